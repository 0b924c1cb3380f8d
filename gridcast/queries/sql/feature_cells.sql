SELECT market_id, origin, feature, CASE WHEN isfinite(cell) THEN cell END AS value
FROM (SELECT DISTINCT market_id, origin, COLUMNS('^fe_')::DOUBLE FROM daily_features)
UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS('^fe_')))
