-- uses: clean_prices, dayahead_points, weather_point_hours
WITH inputs AS (
    SELECT 1 AS step, area, ts FROM clean_prices
    UNION ALL SELECT 2, area, ts FROM dayahead_points JOIN market_areas USING (eic)
    UNION ALL SELECT 3, area, ts FROM weather_point_hours JOIN weather_points USING (point_id)
), counted AS (
    SELECT step, area, ts, count(*) AS n
    FROM inputs
    WHERE area IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT step, area, count(*) AS n_keys, count(*) FILTER (n > 1) AS n_repeated_keys,
    max(n) AS max_rows,
    min(ts) FILTER (n > 1) AS first_repeat, max(n) = 1 AS is_unique
FROM counted
GROUP BY step, area
