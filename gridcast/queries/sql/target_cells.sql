SELECT market_id, origin, name[8:]::INT AS horizon, CASE WHEN isfinite(cell) THEN cell END AS actual
FROM (SELECT DISTINCT * FROM daily_targets)
UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('^target_')))
