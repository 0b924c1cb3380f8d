-- uses: typed_price_rows
SELECT market_id, area, ts, wall_to AS datetime_to, price, up AS upward, down AS downward
FROM typed_price_rows
