-- uses: price_features
SELECT market_id, ts AS origin, * EXCLUDE (market_id, ts)
FROM price_features
WHERE hour(timezone('Europe/Riga', ts)) = 0
