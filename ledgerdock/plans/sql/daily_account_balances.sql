WITH calendar AS (
    SELECT *, unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS day
    FROM stored_accounts
)
SELECT
    c.account_id,
    day,
    count(*) FILTER (transaction_date::DATE = day) AS transactions,
    coalesce(sum(signed_amount) FILTER (transaction_date::DATE = day), 0)::DECIMAL(22, 2) AS net_movement,
    (balance + coalesce(sum(signed_amount), 0))::DECIMAL(22, 2) AS closing_balance
FROM calendar c LEFT JOIN signed_transactions t ON t.account_id = c.account_id AND transaction_date::DATE <= day
WHERE day >= open_date
GROUP BY c.account_id, day, balance
