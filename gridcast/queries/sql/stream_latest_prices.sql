-- uses: typed_price_rows
SELECT market_id, area, wall AS interval_start, up AS upward, down AS downward, received_at,
    count(*) OVER (PARTITION BY market_id, area, wall) AS n_rows
FROM typed_price_rows
WHERE area IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY market_id, area, wall ORDER BY received_at DESC, up DESC NULLS LAST,
    down DESC NULLS LAST) = 1
