-- uses: hourly_grid, load_area_weather
WITH observed AS (
    SELECT market_id, ts, series, avg(reading) AS seen
    FROM (SELECT * FROM hourly_grid LEFT JOIN load_area_weather USING (market_id, ts))
    UNPIVOT INCLUDE NULLS (
        reading FOR series IN (temperature_2m, windspeed_10m, shortwave_radiation, cloudcover,
        pressure_msl)
    )
    GROUP BY market_id, ts, series
), neighbours AS (
    SELECT *, epoch(ts) / 3600 AS now,
        max(CASE WHEN seen IS NOT NULL THEN epoch(ts) / 3600 END) OVER earlier AS earlier_at,
        min(CASE WHEN seen IS NOT NULL THEN epoch(ts) / 3600 END) OVER later AS later_at,
        last_value(seen IGNORE NULLS) OVER earlier AS earlier_value,
        last_value(seen IGNORE NULLS) OVER later AS later_value
    FROM observed
    WINDOW earlier AS (PARTITION BY market_id, series ORDER BY ts),
        later AS (PARTITION BY market_id, series ORDER BY ts DESC)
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
SELECT market_id, series, ts, value, seen IS NULL AND value IS NOT NULL AS is_filled
FROM filled
