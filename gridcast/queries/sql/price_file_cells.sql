WITH texts AS (
    SELECT *,
        string_split_regex(regexp_replace(coalesce(payload, ''), '^\x{FEFF}', ''), '\r?\n') AS lines,
        [len(string_split(lines[1], mark)) FOR mark IN [',', ';', '|', chr(9)]] AS counts,
        if(list_sort(counts)[3] = list_max(counts), 2, list_position(counts, list_max(counts)))
            AS choice
    FROM price_files
), numbered AS (
    SELECT file_id, market_id, coalesce(starts_with(payload, chr(65279)), false) AS has_bom,
        ['comma', 'semicolon', 'pipe', 'tab'][choice] AS delimiter,
        [',', ';', '|', chr(9)][choice] AS mark,
        unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM texts
)
SELECT *, [
    nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '')
    FOR cell
        IN regexp_extract_all(line || mark, '("(?:[^"]|"")*"|[^' || mark || ']*)[' || mark || ']', 1)
] AS cells
FROM numbered
WHERE line_number = 1 OR line != ''
