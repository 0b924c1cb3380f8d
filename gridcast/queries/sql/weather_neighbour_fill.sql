-- uses: weather_cells
WITH pairs AS (
    SELECT g.point_id, g.ts, g.var_name, n.value, greatest(1, 2 * 6371 * asin(sqrt(
        sin(radians(n.lat - g.lat) / 2) ** 2
        + cos(radians(n.lat)) * cos(radians(g.lat)) * sin(radians(n.lon - g.lon) / 2) ** 2))) AS km
    FROM weather_cells g
    LEFT JOIN weather_cells n USING (area, ts, var_name)
    WHERE g.value IS NULL
)
SELECT point_id, ts, var_name, count(value) AS n_neighbours,
    sum(value / km / km) / sum(1 / km / km) FILTER (value IS NOT NULL) AS estimate
FROM pairs
GROUP BY point_id, ts, var_name
