-- uses: pooled_prices
WITH hours AS (
    SELECT market_id, ts, count(*) AS n_values, min(value) AS low, max(value) AS high,
        high - low AS spread
    FROM pooled_prices
    GROUP BY market_id, ts
)
SELECT *,
    count(*) FILTER (spread > 0.01::DOUBLE) OVER (PARTITION BY market_id) AS market_breaches,
    count(*) OVER (PARTITION BY market_id) AS market_hours
FROM hours
QUALIFY spread > 0.01::DOUBLE
