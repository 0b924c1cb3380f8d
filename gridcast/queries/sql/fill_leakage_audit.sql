-- uses: target_hourly
WITH ahead AS (
    SELECT market_id, ts, is_filled,
        min(CASE WHEN n_values > 0 THEN ts END)
            OVER (PARTITION BY market_id ORDER BY ts DESC) AS seen_at
    FROM target_hourly
), pairs AS (
    SELECT g.market_id, g.ts AS origin, (epoch(g.ts) - epoch(a.ts)) / 3600 AS age,
        age > 0 AND seen_at >= g.ts AS leaks
    FROM hourly_grid g
    LEFT JOIN (SELECT * FROM ahead WHERE is_filled) a
        ON a.market_id = g.market_id AND (epoch(g.ts) - epoch(a.ts)) / 3600 BETWEEN -23 AND 168
    WHERE local_hour = 0
)
SELECT market_id, origin,
    count(*) FILTER (leaks)::INT AS n_leaking,
    count(*) FILTER (leaks AND age = 1) > 0 AS lag_1_leaks,
    count(*) FILTER (age > 0)::INT AS n_filled_past,
    count(*) FILTER (age <= 0)::INT AS n_filled_targets
FROM pairs
GROUP BY market_id, origin
