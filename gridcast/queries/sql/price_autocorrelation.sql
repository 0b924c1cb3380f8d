-- uses: target_hourly
WITH observed AS (
    SELECT market_id, epoch(ts)::BIGINT // 3600 AS hour, y FROM target_hourly WHERE n_values > 0
), pairs AS (
    SELECT l.market_id, lag_hours, l.y, e.y AS earlier
    FROM (SELECT *, unnest(range(1, 169)) AS lag_hours FROM observed) l
    JOIN observed e ON e.market_id = l.market_id AND e.hour = l.hour - lag_hours
)
SELECT market_id, lag_hours::INT AS lag_hours, count(y) AS n_pairs,
    CASE WHEN min(y) < max(y) AND min(earlier) < max(earlier)
        THEN corr(y, earlier) END AS correlation
FROM (SELECT market_id, unnest(range(1, 169)) AS lag_hours FROM markets)
LEFT JOIN pairs USING (market_id, lag_hours)
GROUP BY ALL
