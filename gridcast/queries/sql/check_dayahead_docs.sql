-- uses: dayahead_points
SELECT doc_id, CASE
    WHEN NOT is_whole THEN 'malformed'
    WHEN count(ts) = 0 THEN 'empty'
    WHEN count(DISTINCT ts) < count(ts) THEN 'repeated_time'
    ELSE 'ok' END AS status,
    count(ts) AS n_points, min(ts) AS first_ts, max(ts) AS last_ts,
    d.eic IN (SELECT eic FROM market_areas WHERE eic IS NOT NULL) AS known_zone
FROM dayahead_texts d LEFT JOIN dayahead_points USING (doc_id)
GROUP BY doc_id, d.eic, is_whole
