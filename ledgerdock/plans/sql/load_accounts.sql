SELECT kept.* REPLACE (
    coalesce(latest.balance, kept.balance) AS balance,
    if(latest.balance IS NULL, kept.loaded_at, TIMESTAMP '2024-11-01 06:00:00') AS loaded_at
)
FROM kept_accounts kept LEFT JOIN last_accounts latest USING (account_id)
