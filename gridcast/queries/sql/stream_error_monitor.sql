-- uses: baseline_forecast
SELECT market_id, date_trunc('week', timezone('Europe/Riga', origin))::DATE AS week_start,
    count(*) AS n, avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse
FROM baseline_forecast
WHERE error IS NOT NULL
GROUP BY market_id, week_start
