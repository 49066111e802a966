SELECT record_no, batch_date, transaction_id, reasons
FROM transaction_feed JOIN judged_records USING (record_no, batch_date)
WHERE entity = 'transactions' AND reasons IS NOT NULL
