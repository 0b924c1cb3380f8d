-- uses: holdout_split
SELECT feature,
    avg((value IS NULL)::INT) FILTER (split = 'train') AS train_null_share,
    avg((value IS NULL)::INT) FILTER (split = 'test') AS test_null_share,
    avg(value) FILTER (split = 'train') AS train_mean,
    avg(value) FILTER (split = 'test') AS test_mean,
    stddev_pop(value) FILTER (split = 'train') AS train_std,
    stddev_pop(value) FILTER (split = 'test') AS test_std,
    CASE WHEN train_std >= 1e-9 THEN (test_mean - train_mean) / train_std END AS shift
FROM feature_cells LEFT JOIN holdout_split USING (market_id, origin)
GROUP BY feature
