-- uses: target_cells
SELECT t.market_id, t.origin, t.horizon,
    to_timestamp(epoch(t.origin) + t.horizon * 3600) AS valid_at,
    t.actual, e.actual AS yhat, e.actual - t.actual AS error
FROM target_cells t
LEFT JOIN target_cells e ON e.market_id = t.market_id AND e.horizon = t.horizon
    AND timezone('Europe/Riga', e.origin) = timezone('Europe/Riga', t.origin) - INTERVAL 1 DAY
