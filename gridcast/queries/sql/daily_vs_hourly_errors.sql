-- uses: baseline_forecast
WITH pairs AS (
    SELECT market_id, 'hourly' AS grain, actual, error
    FROM baseline_forecast
    WHERE error IS NOT NULL
    UNION ALL
    SELECT market_id, 'daily', avg(actual), avg(yhat) - avg(actual)
    FROM baseline_forecast
    GROUP BY market_id, origin
    HAVING count(error) = 24
)
SELECT market_id, grain, count(*) AS n, avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse,
    100 * avg(abs(error / actual)) FILTER (abs(actual) > 1e-6) AS mape
FROM pairs
GROUP BY market_id, grain
