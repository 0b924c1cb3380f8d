-- uses: hourly_grid, load_dayahead_prices
WITH observed AS (
    SELECT market_id, ts, avg(da_price_eur) AS seen, count(da_price_eur) AS n_areas
    FROM hourly_grid LEFT JOIN load_dayahead_prices USING (market_id, ts)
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
        WHEN now - earlier_at <= 3 THEN coalesce(
            (earlier_value * (later_at - now) + later_value * (now - earlier_at))
                / (later_at - earlier_at),
            earlier_value, later_value)
        END AS value
    FROM neighbours
)
SELECT market_id, ts, value AS da_mean, seen IS NULL AND value IS NOT NULL AS is_filled, n_areas
FROM filled
