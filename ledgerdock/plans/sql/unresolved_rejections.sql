SELECT transaction_id, batch_date, record_no, reasons, count(*) OVER same_id AS records
FROM typed_transactions ANTI JOIN stored_transactions USING (transaction_id)
WHERE transaction_id IS NOT NULL
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY arrival = max(arrival) OVER same_id AND bool_and(reasons IS NOT NULL) OVER same_id
