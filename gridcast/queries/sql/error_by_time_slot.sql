-- uses: baseline_forecast
WITH errors AS (
    SELECT *, timezone('Europe/Riga', valid_at) AS wall
    FROM baseline_forecast
    WHERE error IS NOT NULL
), overall AS (
    SELECT market_id, avg(abs(error)) AS market_mae FROM errors GROUP BY market_id
)
SELECT market_id, (isodow(wall) - 1)::INT AS dow, hour(wall)::INT AS local_hour, count(*) AS n,
    avg(abs(error)) AS mae, avg(error) AS bias, mae / nullif(max(market_mae), 0) AS relative_mae
FROM errors JOIN overall USING (market_id)
GROUP BY market_id, dow, local_hour
