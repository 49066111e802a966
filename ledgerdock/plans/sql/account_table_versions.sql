WITH versions AS (
    SELECT 0 AS version, NULL::DATE AS batch_date
    UNION ALL
    SELECT (row_number() OVER (ORDER BY batch_date))::INT, batch_date FROM account_feed GROUP BY batch_date
),
writes AS (
    SELECT account_id, balance, 0 AS written_in, 0 AS arrival FROM stored_accounts
    UNION ALL
    SELECT account_id, balance, version, arrival FROM valid_accounts JOIN versions USING (batch_date)
),
held AS (
    SELECT version, min(written_in) AS first_in, max(written_in) AS last_in, arg_max(balance, arrival) AS balance
    FROM versions JOIN writes ON written_in <= version
    GROUP BY version, account_id
)
SELECT
    version,
    batch_date,
    count(*) FILTER (first_in = version AND version > 0) AS inserted,
    count(*) FILTER (last_in = version AND first_in < version) AS updated,
    count(balance) AS accounts,
    coalesce(sum(balance), 0)::DECIMAL(22, 2) AS balance_total
FROM versions LEFT JOIN held USING (version)
GROUP BY version, batch_date
