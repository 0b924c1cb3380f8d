-- uses: holdout_split
WITH origins AS (
    SELECT origin, row_number() OVER (ORDER BY origin) - 1 AS place, count(*) OVER () AS n
    FROM (SELECT DISTINCT origin FROM holdout_split WHERE split = 'train')
)
SELECT fold::INT AS fold, market_id, origin,
    if(place < n - (3 - fold) * (n // 4), 'fit', 'validate') AS role
FROM (SELECT *, unnest(range(3)) AS fold FROM origins) JOIN holdout_split USING (origin)
WHERE n >= 4 AND place < n - (2 - fold) * (n // 4)
