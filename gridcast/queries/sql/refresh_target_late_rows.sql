-- uses: target_hourly
WITH early AS (
    SELECT *, coalesce(max(abs(up - down)) OVER (PARTITION BY market_id), 0) < 1e-9 AS agree
    FROM typed_price_rows
    WHERE received_at < TIMESTAMPTZ '2024-09-15 00:00:00+00'
), early_pool AS (
    SELECT market_id, ts, unnest([up, down, if(agree, up, list_avg([up, down]))]) AS value
    FROM early
), observed AS (
    SELECT market_id, ts, median(value) AS seen, count(value) AS n_values
    FROM hourly_grid LEFT JOIN early_pool USING (market_id, ts)
    GROUP BY market_id, ts
), neighbours AS (
    SELECT *, epoch(ts) / 3600 AS now,
        max(CASE WHEN seen IS NOT NULL THEN epoch(ts) / 3600 END) OVER earlier AS earlier_at,
        min(CASE WHEN seen IS NOT NULL THEN epoch(ts) / 3600 END) OVER later AS later_at,
        last_value(seen IGNORE NULLS) OVER earlier AS earlier_value,
        last_value(seen IGNORE NULLS) OVER later AS later_value
    FROM observed
    WINDOW earlier AS (PARTITION BY market_id ORDER BY ts),
        later AS (PARTITION BY market_id ORDER BY ts DESC)
), filled AS (
    SELECT *, CASE
        WHEN seen IS NOT NULL THEN seen
        WHEN now - earlier_at <= 3 OR later_at - now <= 3 THEN coalesce(
            (earlier_value * (later_at - now) + later_value * (now - earlier_at))
                / (later_at - earlier_at),
            earlier_value, later_value)
        END AS value
    FROM neighbours
)
SELECT market_id, ts, value AS old_y, y AS new_y,
    seen IS NULL AND value IS NOT NULL AS was_filled, is_filled,
    if(value IS NULL, 'added', 'revised') AS outcome
FROM filled JOIN target_hourly USING (market_id, ts)
WHERE (value IS NULL) != (y IS NULL) OR abs(value - y) > 1e-6
