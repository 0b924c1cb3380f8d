WITH documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM weather_docs
), catalogue AS (
    SELECT coalesce(list(var_name), []) AS supported FROM weather_variables
)
SELECT doc_id, CASE
    WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
    WHEN json_type(body, '$.hourly.time') IS DISTINCT FROM 'ARRAY' THEN 'no_hourly'
    WHEN list_unique(json_type(body, '$.hourly.*')) > 1
        OR list_unique(json_array_length(body, '$.hourly.*')) > 1 THEN 'ragged'
    ELSE 'ok' END AS status,
    CASE WHEN status IN ('ok', 'ragged')
        THEN json_array_length(body, '$.hourly.time')::BIGINT END AS n_times,
    coalesce(list_unique(list_concat(requested, supported)) - len(supported), 0)::BIGINT
        AS n_unsupported,
    point_id IN (SELECT point_id FROM weather_points) AS known_point
FROM documents, catalogue
