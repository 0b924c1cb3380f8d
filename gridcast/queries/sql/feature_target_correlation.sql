-- uses: holdout_split
WITH pairs AS (
    SELECT feature, horizon, value, actual, split = 'train' AND value + actual IS NOT NULL AS counts
    FROM holdout_split JOIN feature_cells USING (market_id, origin)
    JOIN target_cells USING (market_id, origin)
)
SELECT feature, horizon, count(*) FILTER (counts) AS n, CASE
    WHEN min(value) FILTER (counts) < max(value) FILTER (counts)
        AND min(actual) FILTER (counts) < max(actual) FILTER (counts)
    THEN corr(value, actual) FILTER (counts) END AS correlation
FROM pairs
GROUP BY feature, horizon
