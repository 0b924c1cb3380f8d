-- uses: check_dayahead_docs
WITH hours AS (
    SELECT doc_id,
        to_timestamp(unnest(range(epoch(first_ts)::BIGINT, epoch(last_ts)::BIGINT + 1, 3600))) AS ts
    FROM check_dayahead_docs
    WHERE status = 'ok'
)
SELECT doc_id, d.eic, fetched_at, ts, price,
    row_number() OVER (PARTITION BY d.eic, ts ORDER BY batch_seq, doc_id) AS place
FROM hours
JOIN dayahead_docs d USING (doc_id)
LEFT JOIN dayahead_points USING (doc_id, ts)
