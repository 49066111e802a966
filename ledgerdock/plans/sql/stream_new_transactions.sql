SELECT * EXCLUDE (record_no, batch_date, arrival), batch_date, record_no
FROM valid_transactions ANTI JOIN stored_transactions USING (transaction_id)
QUALIFY arrival = min(arrival) OVER (PARTITION BY transaction_id)
