-- uses: market_series
WITH day_means AS (
    SELECT market_id, series, timezone('Europe/Riga', ts)::DATE AS local_date,
        avg(value) AS day_mean
    FROM market_series
    WHERE series IN ('y', 'temperature_2m', 'windspeed_10m')
    GROUP BY ALL
    HAVING count(value) = count(*)
)
SELECT *, (day_mean - avg(day_mean) OVER history) / stddev_pop(day_mean) OVER history AS z,
    count(*) OVER history AS n_days
FROM day_means
WINDOW history AS (PARTITION BY market_id, series)
QUALIFY stddev_pop(day_mean) OVER history >= 1e-9 AND abs(round(z, 6)) > 3
