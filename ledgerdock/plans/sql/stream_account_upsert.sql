SELECT kept.* REPLACE (
    coalesce(latest.balance, kept.balance) AS balance,
    coalesce(latest.batch_date + INTERVAL 6 HOUR, kept.loaded_at) AS loaded_at
)
FROM kept_accounts kept LEFT JOIN last_accounts latest USING (account_id)
