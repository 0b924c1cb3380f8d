-- uses: dayahead_hourly
SELECT market_id, ts,
    lag(da_mean, 0) OVER series AS fe_ed_lag_0,
    lag(da_mean, 1) OVER series AS fe_ed_lag_1,
    lag(da_mean, 24) OVER series AS fe_ed_lag_24,
    CASE WHEN count(da_mean) OVER past_24 = 24
        THEN avg(da_mean) OVER past_24 END AS fe_ed_roll_mean_24,
    CASE WHEN count(da_mean) OVER past_24 = 24
        THEN stddev_pop(da_mean) OVER past_24 END AS fe_ed_roll_std_24,
    CASE WHEN count(da_mean) OVER past_168 = 168
        THEN avg(da_mean) OVER past_168 END AS fe_ed_roll_mean_168,
    CASE WHEN count(da_mean) OVER past_168 = 168
        THEN stddev_pop(da_mean) OVER past_168 END AS fe_ed_roll_std_168,
    da_mean - lag(da_mean, 1) OVER series AS fe_ed_diff_1,
    da_mean - lag(da_mean, 24) OVER series AS fe_ed_diff_24
FROM dayahead_hourly
WINDOW series AS (PARTITION BY market_id ORDER BY ts),
    past_24 AS (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
    past_168 AS (series ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
