-- uses: hourly_grid, clean_prices, load_dayahead_prices, weather_point_hours
WITH p AS (
    SELECT DISTINCT market_id, area, ts FROM clean_prices WHERE price IS NOT NULL
), w AS (
    SELECT DISTINCT area, ts
    FROM weather_point_hours JOIN weather_points USING (point_id)
    WHERE temperature_2m + windspeed_10m + shortwave_radiation + cloudcover + pressure_msl
        IS NOT NULL
)
SELECT area, local_date, market_id, count(*)::INT AS n_hours, count(p.ts)::INT AS price_hours,
    count(da_price_eur)::INT AS dayahead_hours, count(w.ts)::INT AS weather_hours,
    least(price_hours, dayahead_hours, weather_hours) = n_hours AS is_complete
FROM market_areas
JOIN hourly_grid USING (market_id)
LEFT JOIN p USING (market_id, area, ts)
LEFT JOIN load_dayahead_prices USING (market_id, area, ts)
LEFT JOIN w USING (area, ts)
GROUP BY area, local_date, market_id
