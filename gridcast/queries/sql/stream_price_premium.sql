-- uses: clean_prices, load_dayahead_prices
SELECT area, ts, market_id, avg(value) AS balancing, da_price_eur,
    balancing - da_price_eur AS premium
FROM (SELECT market_id, area, ts, unnest([upward, downward]) AS value FROM clean_prices)
JOIN load_dayahead_prices USING (market_id, area, ts)
WHERE value IS NOT NULL AND da_price_eur IS NOT NULL
GROUP BY area, ts, market_id, da_price_eur
