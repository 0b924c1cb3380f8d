-- uses: baseline_forecast
SELECT market_id,
    CASE
        WHEN timezone('Europe/Riga', origin) BETWEEN '2023-09-01 00:00' AND '2024-08-31 23:00'
            THEN 'train'
        WHEN timezone('Europe/Riga', origin) BETWEEN '2024-09-01 00:00' AND '2024-09-30 23:00'
            THEN 'test'
        END AS split,
    horizon, count(error) AS n, avg(abs(error)) AS mae, avg(error ** 2) AS mse, sqrt(mse) AS rmse
FROM baseline_forecast
WHERE split IS NOT NULL
GROUP BY market_id, split, horizon
