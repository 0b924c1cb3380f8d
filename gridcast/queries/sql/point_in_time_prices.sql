-- uses: hourly_grid, pooled_prices
WITH origins AS (
    SELECT market_id, ts AS origin FROM hourly_grid WHERE local_hour = 0
), known AS (
    SELECT o.market_id, origin, ts, median(value) AS y,
        epoch(origin) - epoch(ts) <= 86400 AS is_recent
    FROM origins o
    LEFT JOIN pooled_prices p ON p.market_id = o.market_id AND ts < origin AND received_at <= origin
    GROUP BY o.market_id, origin, ts
)
SELECT market_id, origin, max(ts) AS last_ts, arg_max(y, ts) AS last_y,
    count(y) FILTER (is_recent)::INT AS n_known_24, avg(y) FILTER (is_recent) AS mean_24
FROM known
GROUP BY market_id, origin
