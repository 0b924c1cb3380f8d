-- uses: target_hourly, dayahead_hourly, weather_series
SELECT market_id, series, ts, value, is_filled FROM weather_series
UNION ALL SELECT market_id, 'y', ts, y, is_filled FROM target_hourly
UNION ALL SELECT market_id, 'da_mean', ts, da_mean, is_filled FROM dayahead_hourly
