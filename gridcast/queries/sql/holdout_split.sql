-- uses: feature_cells, target_cells
WITH f AS (
    SELECT market_id, origin, count(value)::INT AS n_features FROM feature_cells GROUP BY ALL
), t AS (
    SELECT market_id, origin, count(actual)::INT AS n_labels FROM target_cells GROUP BY ALL
)
SELECT market_id, origin,
    CASE
        WHEN timezone('Europe/Riga', origin) BETWEEN '2023-09-01 00:00' AND '2024-08-31 23:00'
            THEN 'train'
        WHEN timezone('Europe/Riga', origin) BETWEEN '2024-09-01 00:00' AND '2024-09-30 23:00'
            THEN 'test'
        END AS split,
    n_features, n_labels
FROM f JOIN t USING (market_id, origin)
WHERE split IS NOT NULL
