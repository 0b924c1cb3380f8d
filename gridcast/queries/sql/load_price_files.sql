-- uses: check_price_files
WITH named AS (
    SELECT file_id, l.market_id, list_has_all(h.cells, ['Upward', 'Downward']) AS has_directions,
        l.cells[list_position(h.cells, 'datetime_from')] AS datetime_from,
        l.cells[list_position(h.cells, 'datetime_to')] AS datetime_to,
        l.cells[list_position(h.cells, 'area')] AS area,
        l.cells[list_position(h.cells, 'Upward')] AS upward,
        l.cells[list_position(h.cells, 'Downward')] AS downward,
        l.cells[list_position(h.cells, 'Target')] AS target
    FROM price_file_cells l
    JOIN price_file_cells h USING (file_id)
    JOIN check_price_files USING (file_id)
    WHERE h.line_number = 1 AND l.line_number > 1 AND status = 'ok'
), pointed AS (
    SELECT *, translate(upward, ', ' || chr(160), '.') AS up_text,
        translate(downward, ', ' || chr(160), '.') AS down_text
    FROM named
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(datetime_from, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):\d\d?')
            THEN try_strptime(datetime_from, '%Y-%m-%d %H:%M') END AS wall,
        CASE WHEN regexp_full_match(datetime_to, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):\d\d?')
            THEN try_strptime(datetime_to, '%Y-%m-%d %H:%M') END AS wall_to,
        CASE WHEN regexp_full_match(up_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            AND isfinite(try_cast(up_text AS DOUBLE)) THEN try_cast(up_text AS DOUBLE) END AS up,
        CASE WHEN regexp_full_match(down_text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            AND isfinite(try_cast(down_text AS DOUBLE))
                THEN try_cast(down_text AS DOUBLE) END AS down
    FROM pointed
), zoned AS (
    -- Riga is two hours ahead of UTC in winter, and three in summer.
    SELECT *, date_trunc('hour', wall) AS wall_hour,
        to_timestamp(epoch(wall_hour) - 2 * 3600) AS in_winter,
        to_timestamp(epoch(wall_hour) - 3 * 3600) AS in_summer,
        timezone('Europe/Riga', in_winter) = wall_hour AS is_winter,
        timezone('Europe/Riga', in_summer) = wall_hour AS is_summer
    FROM parsed
), typed AS (
    SELECT *, CASE WHEN NOT is_summer THEN in_winter WHEN NOT is_winter THEN in_summer END AS ts
    FROM zoned
)
SELECT file_id, market_id, area, ts, wall_to AS datetime_to, CASE
    WHEN NOT has_directions THEN
        CASE WHEN regexp_full_match(target, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            AND isfinite(try_cast(target AS DOUBLE)) THEN try_cast(target AS DOUBLE) END
    WHEN coalesce(max(abs(up - down)) OVER (PARTITION BY file_id), 0) < 1e-9 THEN up
    ELSE list_avg([up, down]) END AS price,
    up AS upward, down AS downward
FROM typed
