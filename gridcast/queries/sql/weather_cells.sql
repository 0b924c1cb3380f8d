-- uses: weather_point_hours
SELECT point_id, area, lat, lon, ts, var_name, value
FROM weather_point_hours
UNPIVOT INCLUDE NULLS (
    value FOR var_name IN (temperature_2m, windspeed_10m, shortwave_radiation, cloudcover,
    pressure_msl)
)
JOIN weather_points USING (point_id)
