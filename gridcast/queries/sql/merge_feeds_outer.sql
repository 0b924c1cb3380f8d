-- uses: pooled_prices, load_dayahead_prices, load_area_weather
WITH p AS (
    SELECT market_id, ts, median(value) AS y FROM pooled_prices GROUP BY ALL
), d AS (
    SELECT market_id, ts, avg(da_price_eur) AS da_mean FROM load_dayahead_prices GROUP BY ALL
), w AS (
    SELECT market_id, ts, avg(COLUMNS(* EXCLUDE (market_id, area, ts)))
    FROM load_area_weather
    GROUP BY ALL
)
SELECT *, p.ts IS NOT NULL AS in_price, d.ts IS NOT NULL AS in_dayahead,
    w.ts IS NOT NULL AS in_weather
FROM p FULL JOIN d USING (market_id, ts) FULL JOIN w USING (market_id, ts)
