SELECT
    account_id,
    min(batch_date) AS first_used_on,
    arrived_on,
    (arrived_on - min(batch_date))::INTEGER AS days_late,
    count(*) AS orphaned_records
FROM valid_transactions
LEFT JOIN (SELECT account_id, min(batch_date) AS arrived_on FROM valid_accounts GROUP BY ALL) USING (account_id)
WHERE account_id NOT IN (SELECT account_id FROM stored_accounts) AND (arrived_on IS NULL OR batch_date < arrived_on)
GROUP BY account_id, arrived_on
