-- uses: weather_hourly
SELECT market_id, ts AS origin,
    lag(product, 1) OVER series AS wind_sun_lag_1,
    lag(product, 24) OVER series AS wind_sun_lag_24,
    lag(product, 168) OVER series AS wind_sun_lag_168,
    CASE WHEN count(product) OVER past_24 = 24
        THEN avg(product) OVER past_24 END AS wind_sun_roll_mean_24,
    CASE WHEN count(product) OVER past_168 = 168
        THEN avg(product) OVER past_168 END AS wind_sun_roll_mean_168
FROM (SELECT *, windspeed_10m * shortwave_radiation AS product FROM weather_hourly)
WINDOW series AS (PARTITION BY market_id ORDER BY ts),
    past_24 AS (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
    past_168 AS (series ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
QUALIFY hour(timezone('Europe/Riga', ts)) = 0
