-- uses: market_series
WITH marked AS (
    SELECT *, count(value) FILTER (NOT is_filled) OVER in_order AS observations_so_far,
        lag(ts) OVER in_order IS NULL AS is_first, lead(ts) OVER in_order IS NULL AS is_last
    FROM market_series
    WINDOW in_order AS (PARTITION BY market_id, series ORDER BY ts)
)
SELECT market_id, series, min(ts) AS gap_start, count(*) AS n_hours, count(value) AS n_filled, CASE
    WHEN bool_or(is_first) AND bool_or(is_last) THEN 'whole'
    WHEN bool_or(is_first) THEN 'leading'
    WHEN bool_or(is_last) THEN 'trailing'
    ELSE 'inner' END AS kind
FROM marked
WHERE value IS NULL OR is_filled
GROUP BY market_id, series, observations_so_far
