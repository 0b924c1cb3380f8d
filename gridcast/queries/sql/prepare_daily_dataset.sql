-- uses: price_features, dayahead_features, weather_features, horizon_targets
SELECT market_id, ts AS origin, * EXCLUDE (market_id, ts)
FROM price_features
JOIN dayahead_features USING (market_id, ts)
JOIN weather_features USING (market_id, ts)
JOIN horizon_targets USING (market_id, ts)
WHERE hour(timezone('Europe/Riga', ts)) = 0
