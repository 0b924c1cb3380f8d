-- uses: weather_cells, check_weights
SELECT area, ts, var_name, count(value) AS n_present,
    coalesce(sum(share) FILTER (value IS NOT NULL), 0) AS present_share,
    coalesce(sum(value * share), 0) AS shrunk,
    CASE WHEN abs(present_share) >= 1e-12 THEN shrunk / present_share END AS rescaled
FROM weather_cells JOIN check_weights USING (point_id, area)
WHERE status = 'ok'
GROUP BY area, ts, var_name, n_points
HAVING n_present < n_points
