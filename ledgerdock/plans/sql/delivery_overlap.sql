SELECT batch_date, first_batch_date, count(DISTINCT transaction_id) AS ids, count(*) AS records
FROM (
    SELECT *, min(batch_date) OVER (PARTITION BY transaction_id) AS first_batch_date
    FROM typed_transactions
    WHERE transaction_id IS NOT NULL
)
GROUP BY ALL
