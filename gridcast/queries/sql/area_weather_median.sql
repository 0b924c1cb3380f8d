-- uses: weather_point_hours
SELECT area, ts, count(*) AS n_points,
    median(temperature_2m) AS temperature_2m,
    median(windspeed_10m) AS windspeed_10m,
    median(shortwave_radiation) AS shortwave_radiation,
    median(cloudcover) AS cloudcover,
    median(pressure_msl) AS pressure_msl
FROM weather_point_hours JOIN weather_points USING (point_id) JOIN market_areas USING (area)
GROUP BY area, ts
