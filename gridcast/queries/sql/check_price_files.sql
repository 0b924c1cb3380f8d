-- uses: price_file_cells
SELECT file_id, delimiter, has_bom, count(*) OVER (PARTITION BY file_id) - 1 AS n_lines, CASE
    WHEN line = '' THEN 'empty'
    WHEN NOT list_has_all(cells, ['datetime_from', 'datetime_to', 'area']) THEN 'missing_column'
    WHEN list_has_all(cells, ['Upward', 'Downward']) OR list_has_all(cells, ['Target']) THEN 'ok'
    ELSE 'no_price' END AS status
FROM price_file_cells
QUALIFY line_number = 1
