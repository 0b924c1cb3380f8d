-- uses: check_weather_docs
WITH accepted AS MATERIALIZED (
    SELECT point_id, payload
    FROM weather_docs JOIN check_weather_docs USING (doc_id)
    WHERE status = 'ok'
), entries AS (
    SELECT point_id, unnest(json_extract_string(payload, '$.hourly.time[*]')) AS stamp,
        unnest(json_extract_string(payload, '$.hourly.temperature_2m[*]')) AS temperature_2m,
        unnest(json_extract_string(payload, '$.hourly.windspeed_10m[*]')) AS windspeed_10m,
        unnest(json_extract_string(payload, '$.hourly.shortwave_radiation[*]'))
            AS shortwave_radiation,
        unnest(json_extract_string(payload, '$.hourly.cloudcover[*]')) AS cloudcover,
        unnest(json_extract_string(payload, '$.hourly.pressure_msl[*]')) AS pressure_msl
    FROM accepted
), readings AS (
    SELECT point_id, to_timestamp(epoch(try_strptime(stamp, '%Y-%m-%dT%H:%M'))) AS ts, [
        CASE WHEN regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END
        FOR cell IN [temperature_2m, windspeed_10m, shortwave_radiation, cloudcover, pressure_msl]
    ] AS numbers
    FROM entries
), hours AS (
    SELECT point_id,
        to_timestamp(unnest(range(epoch(min(ts))::BIGINT, epoch(max(ts))::BIGINT + 1, 3600))) AS ts
    FROM readings
    GROUP BY point_id
)
SELECT point_id, ts,
    avg(numbers[1]) AS temperature_2m,
    avg(numbers[2]) AS windspeed_10m,
    avg(numbers[3]) AS shortwave_radiation,
    avg(numbers[4]) AS cloudcover,
    avg(numbers[5]) AS pressure_msl
FROM hours LEFT JOIN readings USING (point_id, ts)
GROUP BY point_id, ts
