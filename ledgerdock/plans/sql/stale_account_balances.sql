SELECT
    account_id,
    refreshed_on,
    max(batch_date) AS last_used_on,
    count(*) AS records_since,
    sum(CASE transaction_type WHEN 'CREDIT' THEN amount WHEN 'DEBIT' THEN -amount ELSE 0 END)::DECIMAL(22, 2)
        AS movement_since
FROM (
    SELECT * FROM valid_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_date, record_no) = 1
)
LEFT JOIN (SELECT account_id, max(batch_date) AS refreshed_on FROM valid_accounts GROUP BY ALL) USING (account_id)
WHERE batch_date > refreshed_on OR (refreshed_on IS NULL AND account_id IN (SELECT account_id FROM stored_accounts))
GROUP BY account_id, refreshed_on
