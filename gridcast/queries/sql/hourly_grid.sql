WITH hours AS (
    SELECT market_id, to_timestamp(unnest(range(
        epoch(timezone('Europe/Riga', start_date::TIMESTAMP))::BIGINT,
        epoch(timezone('Europe/Riga', (end_date + 1)::TIMESTAMP))::BIGINT,
        3600))) AS ts
    FROM markets
)
SELECT market_id, ts,
    timezone('Europe/Riga', ts)::DATE AS local_date,
    hour(timezone('Europe/Riga', ts))::INT AS local_hour,
    (isodow(local_date) - 1)::INT AS dow,
    (dow >= 5)::INT AS is_weekend
FROM hours
