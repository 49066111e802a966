SELECT * FROM stored_transactions
UNION ALL
SELECT * EXCLUDE (record_no, batch_date, arrival) FROM inserted_transactions
