-- uses: hourly_grid, load_dayahead_prices
WITH incomplete AS (
    SELECT area, eic, local_date, count(*) AS n_missing,
        local_date - row_number() OVER (PARTITION BY area ORDER BY local_date)::INT AS run
    FROM market_areas JOIN hourly_grid USING (market_id)
    LEFT JOIN load_dayahead_prices USING (area, ts)
    WHERE eic IS NOT NULL AND da_price_eur IS NULL
    GROUP BY area, eic, local_date
), cut AS (
    SELECT *, (local_date - min(local_date) OVER (PARTITION BY area, run)) // 365 AS request
    FROM incomplete
)
SELECT area, min(local_date) AS first_date, eic, count(*)::INT AS n_days,
    timezone('Europe/Riga', min(local_date)::TIMESTAMP) AS from_ts,
    timezone('Europe/Riga', (max(local_date) + 1)::TIMESTAMP) AS to_ts,
    sum(n_missing)::BIGINT AS n_missing
FROM cut
GROUP BY area, eic, run, request
