-- uses: expanding_folds, target_cells
WITH scores AS (
    SELECT t.horizon, days_back, fold, avg(abs(e.actual - t.actual)) AS mae
    FROM (SELECT *, unnest(range(1, 8)) AS days_back FROM expanding_folds WHERE role = 'validate')
    JOIN target_cells t USING (market_id, origin)
    JOIN target_cells e ON e.market_id = t.market_id AND e.horizon = t.horizon
        AND timezone('Europe/Riga', e.origin)
            = timezone('Europe/Riga', t.origin) - to_days(days_back::INT)
    GROUP BY ALL
), means AS (
    SELECT horizon::INT AS horizon, days_back::INT AS days_back, count(mae)::INT AS n_folds,
        avg(mae) AS cv_mae
    FROM (SELECT * FROM range(24) h(horizon), range(1, 8) d(days_back))
    LEFT JOIN scores USING (horizon, days_back)
    GROUP BY ALL
)
SELECT *, cv_mae IS NOT NULL
    AND row_number() OVER (PARTITION BY horizon ORDER BY round(cv_mae, 6) NULLS LAST, days_back)
        = 1 AS is_best
FROM means
