SELECT transaction_id, s.account_id, s.transaction_date, s.amount, v.status, v.record_no
FROM stored_transactions s JOIN valid_transactions v USING (transaction_id)
WHERE s.status = 'PENDING' AND v.status IN ('SETTLED', 'DECLINED')
QUALIFY v.arrival = max(v.arrival) OVER (PARTITION BY transaction_id)
