SELECT DISTINCT market_id, origin,
    CASE WHEN isfinite(COLUMNS('^(fe|target)_')) THEN COLUMNS('^(fe|target)_') END
FROM daily_features JOIN daily_targets USING (market_id, origin)
