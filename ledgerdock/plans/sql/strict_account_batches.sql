WITH named AS (SELECT batch_date, account_id, count(*) AS times FROM valid_accounts GROUP BY ALL),
batches AS (
    SELECT
        batch_date,
        coalesce(sum(times), 0)::BIGINT AS valid_records,
        count(*) FILTER (times > 1) AS repeated_ids,
        min(account_id) FILTER (times > 1) AS example_id,
        repeated_ids = 0 AS applied
    FROM (SELECT DISTINCT batch_date FROM account_feed) LEFT JOIN named USING (batch_date)
    GROUP BY batch_date
),
writes AS (
    SELECT account_id, balance, NULL AS written_on, 0 AS arrival FROM stored_accounts
    UNION ALL
    SELECT account_id, balance, batch_date, arrival FROM valid_accounts JOIN batches USING (batch_date) WHERE applied
),
held AS (
    SELECT batch_date, arg_max(balance, arrival) AS balance
    FROM batches JOIN writes ON written_on IS NULL OR written_on <= batch_date
    GROUP BY batch_date, account_id
)
SELECT batches.*, count(balance) AS accounts_after, coalesce(sum(balance), 0)::DECIMAL(22, 2) AS balance_total
FROM batches LEFT JOIN held USING (batch_date)
GROUP BY ALL
