-- uses: typed_price_rows
SELECT *
FROM (SELECT market_id, ts, received_at, unnest([price, up, down]) AS value FROM typed_price_rows)
WHERE ts IS NOT NULL AND value IS NOT NULL
