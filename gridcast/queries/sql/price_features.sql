-- uses: target_hourly
SELECT market_id, ts,
    lag(y, 1) OVER series AS fe_bd_lag_1,
    lag(y, 8) OVER series AS fe_bd_lag_8,
    lag(y, 12) OVER series AS fe_bd_lag_12,
    lag(y, 24) OVER series AS fe_bd_lag_24,
    lag(y, 168) OVER series AS fe_bd_lag_168,
    CASE WHEN count(y) OVER past_24 = 24
        THEN avg(y) OVER past_24 END AS fe_bd_roll_mean_24,
    CASE WHEN count(y) OVER past_24 = 24
        THEN stddev_pop(y) OVER past_24 END AS fe_bd_roll_std_24,
    CASE WHEN count(y) OVER past_168 = 168
        THEN avg(y) OVER past_168 END AS fe_bd_roll_mean_168,
    CASE WHEN count(y) OVER past_168 = 168
        THEN stddev_pop(y) OVER past_168 END AS fe_bd_roll_std_168,
    local_hour AS fe_bd_origin_hour, dow AS fe_bd_origin_dow, is_weekend AS fe_bd_origin_is_weekend
FROM target_hourly JOIN hourly_grid USING (market_id, ts)
WINDOW series AS (PARTITION BY market_id ORDER BY ts),
    past_24 AS (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
    past_168 AS (series ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
