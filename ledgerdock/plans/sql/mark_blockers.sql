SELECT
    transaction_id,
    account_id,
    transaction_date,
    batch_date,
    record_no,
    (transaction_date::DATE - DATE '2024-11-01')::INT AS days_blocked
FROM inserted_transactions
WHERE transaction_date > loaded_at
