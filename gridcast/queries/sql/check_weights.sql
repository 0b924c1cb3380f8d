WITH totals AS (
    SELECT *, count(*) OVER same_area AS n_points,
        count(*) FILTER (isfinite(weight)) OVER same_area AS n_weights,
        sum(weight) FILTER (isfinite(weight)) OVER same_area AS total
    FROM weather_points
    WINDOW same_area AS (PARTITION BY area)
)
SELECT point_id, area, n_points, n_weights, CASE
    WHEN n_weights = 0 THEN 'unweighted'
    WHEN n_weights < n_points THEN 'count_mismatch'
    WHEN abs(total) < 1e-12 THEN 'zero_sum'
    ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN weight / total END AS share
FROM totals
