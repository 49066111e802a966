SELECT * EXCLUDE (record_no, batch_date, arrival), TIMESTAMP '2024-11-01 06:00:00' AS loaded_at
FROM valid_transactions
WHERE transaction_date > TIMESTAMP '1970-01-01'
QUALIFY arrival = min(arrival) OVER (PARTITION BY transaction_id)
