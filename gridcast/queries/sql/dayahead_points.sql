-- uses: dayahead_texts
WITH periods AS (
    SELECT doc_id, eic, unnest(regexp_extract_all(xml, '(?s)<Period>(.*?)</Period>', 1)) AS body,
        coalesce(
            nullif(regexp_extract(xml, '<currency_Unit.name>\s*([^<\s]+)', 1), ''),
            nullif(regexp_extract(xml, '<price_Measure_Unit.name>\s*([^<\s]+)', 1), ''),
            'EUR') AS currency
    FROM dayahead_texts
    WHERE is_whole
), points AS (
    SELECT doc_id, eic, currency,
        try_strptime(regexp_extract(body, '<start>\s*([^<\s]*)', 1),
            ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ']) AS period_start,
        coalesce(
            try_cast(regexp_extract(body, '<resolution>\s*PT(\d+)M\s*<', 1) AS INT),
            try_cast(regexp_extract(body, '<resolution>\s*PT(\d+)H\s*<', 1) AS INT) * 60,
            CASE WHEN NOT contains(body, '<resolution') THEN 60 END) AS step_minutes,
        unnest(regexp_extract_all(body, '(?s)<Point>(.*?)</Point>', 1)) AS point
    FROM periods
), cells AS (
    SELECT *, try_cast(regexp_extract(point, '<position>\s*([+-]?\d+)\s*<', 1) AS BIGINT) AS place,
        regexp_extract(point, '<price.amount>([^<]*)', 1) AS amount
    FROM points
)
SELECT doc_id, eic, to_timestamp(epoch(period_start) + (place - 1) * step_minutes * 60) AS ts,
    step_minutes,
    CASE WHEN regexp_full_match(amount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(try_cast(amount AS DOUBLE)) THEN try_cast(amount AS DOUBLE) END AS price,
    currency
FROM cells
WHERE ts IS NOT NULL
