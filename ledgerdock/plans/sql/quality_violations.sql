SELECT record_no, rule, transaction_id, raw AS raw_value
FROM rule_violations JOIN typed_transactions USING (record_no)
WHERE scope = 'feed'
