-- uses: clean_prices
SELECT market_id,
    count(upward - downward) AS n_both,
    count(*) FILTER (abs(upward - downward) >= 1e-9) AS n_differ,
    coalesce(max(abs(upward - downward)), 0) AS max_gap,
    n_differ = 0 AS agree,
    count(downward) FILTER (price IS NULL) AS n_lost
FROM clean_prices
GROUP BY market_id
