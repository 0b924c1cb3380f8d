-- uses: weather_hourly
SELECT market_id, ts,
    lag(temperature_2m, 1) OVER series AS fe_wx_temperature_2m_lag_1,
    lag(temperature_2m, 24) OVER series AS fe_wx_temperature_2m_lag_24,
    lag(temperature_2m, 168) OVER series AS fe_wx_temperature_2m_lag_168,
    CASE WHEN count(temperature_2m) OVER past_24 = 24
        THEN avg(temperature_2m) OVER past_24 END AS fe_wx_temperature_2m_roll_mean_24,
    CASE WHEN count(temperature_2m) OVER past_24 = 24
        THEN stddev_pop(temperature_2m) OVER past_24 END AS fe_wx_temperature_2m_roll_std_24,
    CASE WHEN count(temperature_2m) OVER past_168 = 168
        THEN avg(temperature_2m) OVER past_168 END AS fe_wx_temperature_2m_roll_mean_168,
    CASE WHEN count(temperature_2m) OVER past_168 = 168
        THEN stddev_pop(temperature_2m) OVER past_168 END AS fe_wx_temperature_2m_roll_std_168,
    lag(windspeed_10m, 1) OVER series AS fe_wx_windspeed_10m_lag_1,
    lag(windspeed_10m, 24) OVER series AS fe_wx_windspeed_10m_lag_24,
    lag(windspeed_10m, 168) OVER series AS fe_wx_windspeed_10m_lag_168,
    CASE WHEN count(windspeed_10m) OVER past_24 = 24
        THEN avg(windspeed_10m) OVER past_24 END AS fe_wx_windspeed_10m_roll_mean_24,
    CASE WHEN count(windspeed_10m) OVER past_24 = 24
        THEN stddev_pop(windspeed_10m) OVER past_24 END AS fe_wx_windspeed_10m_roll_std_24,
    CASE WHEN count(windspeed_10m) OVER past_168 = 168
        THEN avg(windspeed_10m) OVER past_168 END AS fe_wx_windspeed_10m_roll_mean_168,
    CASE WHEN count(windspeed_10m) OVER past_168 = 168
        THEN stddev_pop(windspeed_10m) OVER past_168 END AS fe_wx_windspeed_10m_roll_std_168,
    lag(shortwave_radiation, 1) OVER series AS fe_wx_shortwave_radiation_lag_1,
    lag(shortwave_radiation, 24) OVER series AS fe_wx_shortwave_radiation_lag_24,
    lag(shortwave_radiation, 168) OVER series AS fe_wx_shortwave_radiation_lag_168,
    CASE WHEN count(shortwave_radiation) OVER past_24 = 24
        THEN avg(shortwave_radiation) OVER past_24 END AS fe_wx_shortwave_radiation_roll_mean_24,
    CASE WHEN count(shortwave_radiation) OVER past_24 = 24
        THEN stddev_pop(shortwave_radiation)
            OVER past_24 END AS fe_wx_shortwave_radiation_roll_std_24,
    CASE WHEN count(shortwave_radiation) OVER past_168 = 168
        THEN avg(shortwave_radiation) OVER past_168 END AS fe_wx_shortwave_radiation_roll_mean_168,
    CASE WHEN count(shortwave_radiation) OVER past_168 = 168
        THEN stddev_pop(shortwave_radiation)
            OVER past_168 END AS fe_wx_shortwave_radiation_roll_std_168,
    lag(cloudcover, 1) OVER series AS fe_wx_cloudcover_lag_1,
    lag(cloudcover, 24) OVER series AS fe_wx_cloudcover_lag_24,
    lag(cloudcover, 168) OVER series AS fe_wx_cloudcover_lag_168,
    CASE WHEN count(cloudcover) OVER past_24 = 24
        THEN avg(cloudcover) OVER past_24 END AS fe_wx_cloudcover_roll_mean_24,
    CASE WHEN count(cloudcover) OVER past_24 = 24
        THEN stddev_pop(cloudcover) OVER past_24 END AS fe_wx_cloudcover_roll_std_24,
    CASE WHEN count(cloudcover) OVER past_168 = 168
        THEN avg(cloudcover) OVER past_168 END AS fe_wx_cloudcover_roll_mean_168,
    CASE WHEN count(cloudcover) OVER past_168 = 168
        THEN stddev_pop(cloudcover) OVER past_168 END AS fe_wx_cloudcover_roll_std_168,
    lag(pressure_msl, 1) OVER series AS fe_wx_pressure_msl_lag_1,
    lag(pressure_msl, 24) OVER series AS fe_wx_pressure_msl_lag_24,
    lag(pressure_msl, 168) OVER series AS fe_wx_pressure_msl_lag_168,
    CASE WHEN count(pressure_msl) OVER past_24 = 24
        THEN avg(pressure_msl) OVER past_24 END AS fe_wx_pressure_msl_roll_mean_24,
    CASE WHEN count(pressure_msl) OVER past_24 = 24
        THEN stddev_pop(pressure_msl) OVER past_24 END AS fe_wx_pressure_msl_roll_std_24,
    CASE WHEN count(pressure_msl) OVER past_168 = 168
        THEN avg(pressure_msl) OVER past_168 END AS fe_wx_pressure_msl_roll_mean_168,
    CASE WHEN count(pressure_msl) OVER past_168 = 168
        THEN stddev_pop(pressure_msl) OVER past_168 END AS fe_wx_pressure_msl_roll_std_168
FROM weather_hourly
WINDOW series AS (PARTITION BY market_id ORDER BY ts),
    past_24 AS (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
    past_168 AS (series ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
