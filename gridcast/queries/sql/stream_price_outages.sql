-- uses: clean_prices
WITH reported AS (
    SELECT DISTINCT market_id, area, ts
    FROM clean_prices
    WHERE area IS NOT NULL AND ts IS NOT NULL AND coalesce(upward, downward) IS NOT NULL
), steps AS (
    SELECT *, lead(ts) OVER (PARTITION BY market_id, area ORDER BY ts) AS resumed_at FROM reported
)
SELECT market_id, area, to_timestamp(epoch(ts) + 3600) AS gap_start, resumed_at,
    ((epoch(resumed_at) - epoch(ts)) / 3600 - 1)::BIGINT AS n_hours
FROM steps
WHERE n_hours > 3
