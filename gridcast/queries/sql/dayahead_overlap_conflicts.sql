-- uses: dayahead_candidates
SELECT eic, ts, count(*) AS n_docs, arg_min(doc_id, place) AS doc_id,
    max(price) FILTER (place = 1) AS kept_price, min(price) AS low, max(price) AS high
FROM dayahead_candidates
GROUP BY eic, ts
HAVING count(DISTINCT [price]) > 1
