-- uses: weather_series
SELECT market_id, ts,
    max(value) FILTER (series = 'temperature_2m') AS temperature_2m,
    max(value) FILTER (series = 'windspeed_10m') AS windspeed_10m,
    max(value) FILTER (series = 'shortwave_radiation') AS shortwave_radiation,
    max(value) FILTER (series = 'cloudcover') AS cloudcover,
    max(value) FILTER (series = 'pressure_msl') AS pressure_msl
FROM weather_series
GROUP BY market_id, ts
