WITH medians AS (
    SELECT event_type, date_trunc('hour', ts) AS ts, median(value) AS seen
    FROM events
    WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
    GROUP BY ALL
), hours AS (
    SELECT event_type,
        unnest(range(min(ts)::DATE::TIMESTAMP, (max(ts)::DATE + 1)::TIMESTAMP, INTERVAL 1 HOUR))
            AS ts
    FROM medians
    GROUP BY event_type
), observed AS (
    SELECT * FROM hours LEFT JOIN medians USING (event_type, ts)
), neighbours AS (
    SELECT *, epoch(ts) / 3600 AS now,
        max(CASE WHEN seen IS NOT NULL THEN epoch(ts) / 3600 END) OVER earlier AS earlier_at,
        min(CASE WHEN seen IS NOT NULL THEN epoch(ts) / 3600 END) OVER later AS later_at,
        last_value(seen IGNORE NULLS) OVER earlier AS earlier_value,
        last_value(seen IGNORE NULLS) OVER later AS later_value
    FROM observed
    WINDOW earlier AS (PARTITION BY event_type ORDER BY ts),
        later AS (PARTITION BY event_type ORDER BY ts DESC)
), filled AS (
    SELECT *, CASE
        WHEN seen IS NOT NULL THEN seen
        WHEN now - earlier_at <= 3 OR later_at - now <= 3 THEN coalesce(
            (earlier_value * (later_at - now) + later_value * (now - earlier_at))
                / (later_at - earlier_at),
            earlier_value, later_value)
        END AS value
    FROM neighbours
)
SELECT event_type, ts::DATE AS origin_date,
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
    hour(ts)::INT AS fe_bd_origin_hour,
    (isodow(ts) - 1)::INT AS fe_bd_origin_dow,
    (isodow(ts) >= 6)::INT AS fe_bd_origin_is_weekend,
    lead(y, 0) OVER series AS target_0,
    lead(y, 1) OVER series AS target_1,
    lead(y, 2) OVER series AS target_2,
    lead(y, 3) OVER series AS target_3,
    lead(y, 4) OVER series AS target_4,
    lead(y, 5) OVER series AS target_5,
    lead(y, 6) OVER series AS target_6,
    lead(y, 7) OVER series AS target_7,
    lead(y, 8) OVER series AS target_8,
    lead(y, 9) OVER series AS target_9,
    lead(y, 10) OVER series AS target_10,
    lead(y, 11) OVER series AS target_11,
    lead(y, 12) OVER series AS target_12,
    lead(y, 13) OVER series AS target_13,
    lead(y, 14) OVER series AS target_14,
    lead(y, 15) OVER series AS target_15,
    lead(y, 16) OVER series AS target_16,
    lead(y, 17) OVER series AS target_17,
    lead(y, 18) OVER series AS target_18,
    lead(y, 19) OVER series AS target_19,
    lead(y, 20) OVER series AS target_20,
    lead(y, 21) OVER series AS target_21,
    lead(y, 22) OVER series AS target_22,
    lead(y, 23) OVER series AS target_23
FROM (SELECT event_type, ts, value AS y FROM filled)
WINDOW series AS (PARTITION BY event_type ORDER BY ts),
    past_24 AS (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
    past_168 AS (series ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
QUALIFY hour(ts) = 0
