-- uses: check_dayahead_docs
WITH hours AS (
    SELECT eic, max(price) FILTER (epoch(ts) % 3600 = 0) - avg(price) AS error
    FROM dayahead_points JOIN check_dayahead_docs USING (doc_id)
    WHERE status = 'ok' AND step_minutes < 60 AND price IS NOT NULL
    GROUP BY eic, doc_id, floor(epoch(ts) / 3600)
)
SELECT eic, count(*) AS n_hours, count(*) - count(error) AS n_unsampled, avg(error) AS bias,
    avg(abs(error)) AS mean_abs_error, max(abs(error)) AS max_abs_error
FROM hours
GROUP BY eic
