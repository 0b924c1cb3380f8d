-- uses: typed_price_rows
SELECT market_id,
    count(*) AS n_rows,
    count(*) FILTER (wall IS NULL) AS n_bad_time,
    count(*) FILTER (NOT is_winter AND NOT is_summer) AS n_skipped_hour,
    count(*) FILTER (is_winter AND is_summer) AS n_repeated_hour,
    count(*) FILTER (coalesce(lower(up_text), '') IN ('', 'nan'))
        + count(*) FILTER (coalesce(lower(down_text), '') IN ('', 'nan')) AS n_missing_cells,
    2 * n_rows - count(up) - count(down) - n_missing_cells AS n_bad_cells,
    n_rows - count(DISTINCT [area, datetime_from, datetime_to, upward, downward]) AS n_extra_copies
FROM typed_price_rows
GROUP BY market_id
