-- uses: dayahead_candidates
SELECT market_id, area, ts, price AS da_price_eur
FROM dayahead_candidates JOIN market_areas USING (eic)
WHERE place = 1
