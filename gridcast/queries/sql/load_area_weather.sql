-- uses: weather_point_hours, check_weights
SELECT market_id, area, ts,
    if(status = 'ok', sum(coalesce(temperature_2m, 0) * share), avg(temperature_2m))
        AS temperature_2m,
    if(status = 'ok', sum(coalesce(windspeed_10m, 0) * share), avg(windspeed_10m))
        AS windspeed_10m,
    if(status = 'ok', sum(coalesce(shortwave_radiation, 0) * share), avg(shortwave_radiation))
        AS shortwave_radiation,
    if(status = 'ok', sum(coalesce(cloudcover, 0) * share), avg(cloudcover))
        AS cloudcover,
    if(status = 'ok', sum(coalesce(pressure_msl, 0) * share), avg(pressure_msl))
        AS pressure_msl
FROM weather_point_hours JOIN check_weights USING (point_id) JOIN market_areas USING (area)
WHERE status IN ('ok', 'unweighted')
GROUP BY market_id, area, status, ts
