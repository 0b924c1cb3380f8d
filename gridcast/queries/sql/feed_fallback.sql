-- uses: market_series
WITH wanted AS (
    SELECT market_id, series, ts, unnest(range(24, 169, 24)) AS age
    FROM market_series
    WHERE series != 'y' AND value IS NULL
)
SELECT w.market_id, w.series, w.ts, arg_min(value, age) FILTER (value IS NOT NULL) AS fallback,
    min(age) FILTER (value IS NOT NULL)::INT AS age_hours
FROM wanted w
LEFT JOIN market_series s
    ON s.market_id = w.market_id AND s.series = w.series AND epoch(s.ts) = epoch(w.ts) - age * 3600
GROUP BY w.market_id, w.series, w.ts
