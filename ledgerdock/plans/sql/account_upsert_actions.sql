SELECT
    account_id,
    CASE WHEN s.balance IS NULL THEN 'insert' WHEN l.balance IS NULL THEN 'keep' ELSE 'update' END AS action,
    coalesce(records, 0) AS records,
    s.balance AS old_balance,
    coalesce(l.balance, s.balance) AS new_balance,
    (new_balance - old_balance)::DECIMAL(22, 2) AS balance_change
FROM stored_accounts s FULL JOIN last_accounts l USING (account_id)
