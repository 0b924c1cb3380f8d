-- uses: target_hourly
SELECT market_id, ts,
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
FROM target_hourly
WINDOW series AS (PARTITION BY market_id ORDER BY ts)
