-- uses: pooled_prices
SELECT market_id, ts, count(*) AS n_values, median(value) AS y, max(value) - min(value) AS spread
FROM pooled_prices
GROUP BY market_id, ts
