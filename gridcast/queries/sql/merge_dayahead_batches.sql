-- uses: dayahead_candidates
WITH first_load AS (
    SELECT eic, ts, min(place) AS first_place
    FROM dayahead_candidates
    WHERE fetched_at < TIMESTAMPTZ '2024-09-15 00:00:00+00'
    GROUP BY eic, ts
)
SELECT area, ts, price AS da_price_eur, doc_id,
    CASE WHEN first_place = 1 THEN 'kept' WHEN first_place > 1 THEN 'replaced'
        ELSE 'inserted' END AS outcome
FROM dayahead_candidates JOIN market_areas USING (eic) LEFT JOIN first_load USING (eic, ts)
WHERE place = 1
