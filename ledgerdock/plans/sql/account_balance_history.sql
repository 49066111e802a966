WITH daily AS (
    SELECT account_id, batch_date AS valid_from, arg_max(balance, record_no) AS balance FROM valid_accounts GROUP BY ALL
),
starts AS (
    SELECT * FROM daily QUALIFY balance IS DISTINCT FROM lag(balance) OVER (PARTITION BY account_id ORDER BY valid_from)
)
SELECT
    account_id,
    valid_from,
    lead(valid_from) OVER periods AS valid_to,
    balance,
    (balance - lag(balance) OVER periods)::DECIMAL(22, 2) AS balance_change
FROM starts
WINDOW periods AS (PARTITION BY account_id ORDER BY valid_from)
