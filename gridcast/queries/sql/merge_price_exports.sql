-- uses: clean_prices, load_price_files
WITH stored AS (
    SELECT market_id, area, ts, count(*) AS n_rows, avg(price) AS mean_price
    FROM clean_prices
    GROUP BY market_id, area, ts
), exported AS (
    SELECT l.market_id, area, ts, file_id, count(*) AS n_rows, avg(price) AS mean_price
    FROM load_price_files l JOIN price_files USING (file_id)
    GROUP BY l.market_id, area, ts, file_id, fetched_at
    QUALIFY row_number()
        OVER (PARTITION BY l.market_id, area, ts ORDER BY fetched_at DESC, file_id DESC) = 1
)
SELECT market_id, area, ts, file_id, coalesce(e.n_rows, s.n_rows) AS n_rows,
    if(file_id IS NULL, s.mean_price, e.mean_price) AS mean_price,
    CASE WHEN file_id IS NULL THEN 'kept' WHEN s.n_rows IS NULL THEN 'inserted'
        ELSE 'replaced' END AS outcome
FROM stored s FULL JOIN exported e USING (market_id, area, ts)
WHERE area IS NOT NULL AND ts IS NOT NULL
