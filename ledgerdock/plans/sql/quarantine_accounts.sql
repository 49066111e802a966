SELECT record_no, batch_date, account_id, reasons
FROM account_feed JOIN judged_records USING (record_no, batch_date)
WHERE entity = 'accounts' AND reasons IS NOT NULL
