-- The feeds as one cell per record and source column, typed and judged, then put together again.
WITH
source_fields(entity, position, column_name, kind, required, max_length) AS (
    VALUES
        ('transactions', 1, 'transaction_id', 'string', true, 36),
        ('transactions', 2, 'account_id', 'string', true, 20),
        ('transactions', 3, 'bsb', 'string', true, 7),
        ('transactions', 4, 'account_number', 'string', true, 10),
        ('transactions', 5, 'transaction_date', 'timestamp_ntz', true, NULL),
        ('transactions', 6, 'amount', 'decimal(12,2)', true, NULL),
        ('transactions', 7, 'transaction_type', 'string', true, 20),
        ('transactions', 8, 'merchant_name', 'string', false, 100),
        ('transactions', 9, 'merchant_category', 'string', false, 50),
        ('transactions', 10, 'merchant_state', 'string', false, 3),
        ('transactions', 11, 'description', 'string', false, NULL),
        ('transactions', 12, 'balance_after', 'decimal(12,2)', false, NULL),
        ('transactions', 13, 'channel', 'string', false, 20),
        ('transactions', 14, 'status', 'string', false, 20),
        ('accounts', 1, 'account_id', 'string', true, 20),
        ('accounts', 2, 'customer_id', 'string', true, 20),
        ('accounts', 3, 'bsb', 'string', true, 7),
        ('accounts', 4, 'account_number', 'string', true, 10),
        ('accounts', 5, 'account_type', 'string', true, 30),
        ('accounts', 6, 'open_date', 'date', true, NULL),
        ('accounts', 7, 'balance', 'decimal(12,2)', true, NULL),
        ('accounts', 8, 'credit_limit', 'decimal(12,2)', false, NULL)
),
raw_cells AS (
    SELECT 'transactions' AS entity, * FROM transaction_feed
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (record_no, batch_date))))
    UNION ALL
    SELECT 'accounts', * FROM account_feed
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (record_no, batch_date))))
),
cells AS (
    SELECT
        *,
        raw IS NULL OR raw IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ) AS missing,
        TRY_CAST(regexp_extract(raw, '^ *([+-]?[0-9]+(\.[0-9]{1,3})?)[0-9]* *$', 1) AS DECIMAL(18, 3)) AS number,
        CASE
            WHEN missing THEN NULL
            WHEN kind = 'string' THEN raw
            WHEN kind = 'decimal(12,2)' AND abs(number) < 9999999999.995 THEN round(number, 2)::VARCHAR
            WHEN ltrim(raw, ' ') LIKE '0000%' THEN NULL
            WHEN kind = 'date' AND regexp_full_match(raw, ' *\d{4}-\d\d-\d\d *')
                THEN TRY_CAST(trim(raw) AS DATE)::VARCHAR
            WHEN kind = 'timestamp_ntz' AND regexp_full_match(raw, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})? *')
                THEN TRY_CAST(trim(raw) AS TIMESTAMP)::VARCHAR
        END AS typed,
        CASE
            WHEN missing AND required THEN 'missing'
            WHEN NOT missing AND typed IS NULL THEN 'unreadable'
            WHEN length(typed) > max_length THEN 'too_long'
        END AS fault
    FROM raw_cells JOIN source_fields USING (entity, column_name)
),
judged_records AS (
    SELECT
        entity,
        record_no,
        batch_date,
        row_number() OVER (PARTITION BY entity ORDER BY batch_date, record_no) AS arrival,
        map_from_entries(list((column_name, typed))) AS v,
        string_agg(column_name || ':' || fault, ',' ORDER BY position) AS reasons,
        (count(*) FILTER (missing))::INT AS missing_values,
        (count(*) FILTER (fault = 'unreadable'))::INT AS unreadable_values
    FROM cells
    GROUP BY entity, record_no, batch_date
),
typed_transactions AS (
    SELECT
        record_no,
        batch_date,
        v['transaction_id'] AS transaction_id,
        v['account_id'] AS account_id,
        v['bsb'] AS bsb,
        v['account_number'] AS account_number,
        v['transaction_date']::TIMESTAMP AS transaction_date,
        v['amount']::DECIMAL(12, 2) AS amount,
        v['transaction_type'] AS transaction_type,
        v['merchant_name'] AS merchant_name,
        v['merchant_category'] AS merchant_category,
        v['merchant_state'] AS merchant_state,
        v['description'] AS description,
        v['balance_after']::DECIMAL(12, 2) AS balance_after,
        v['channel'] AS channel,
        v['status'] AS status,
        missing_values,
        unreadable_values,
        arrival,
        reasons
    FROM judged_records
    WHERE entity = 'transactions'
),
valid_transactions AS (
    SELECT * EXCLUDE (missing_values, unreadable_values, reasons) FROM typed_transactions WHERE reasons IS NULL
),
valid_accounts AS (
    SELECT
        v['account_id'] AS account_id,
        v['customer_id'] AS customer_id,
        v['bsb'] AS bsb,
        v['account_number'] AS account_number,
        v['account_type'] AS account_type,
        v['open_date']::DATE AS open_date,
        v['balance']::DECIMAL(12, 2) AS balance,
        v['credit_limit']::DECIMAL(12, 2) AS credit_limit,
        batch_date,
        record_no,
        arrival
    FROM judged_records
    WHERE entity = 'accounts' AND reasons IS NULL
),

-- Each account's last valid record, and the row whose details the master keeps.
last_accounts AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS records
    FROM valid_accounts
    QUALIFY arrival = max(arrival) OVER (PARTITION BY account_id)
),
kept_accounts AS (
    SELECT * EXCLUDE (batch_date, record_no, arrival)
    FROM (SELECT *, 0 AS arrival FROM stored_accounts UNION ALL BY NAME SELECT * FROM valid_accounts)
    QUALIFY arrival = min(arrival) OVER (PARTITION BY account_id)
),

-- The high-water mark, and the rows that one load of the whole feed adds.
stored_mark AS (
    SELECT coalesce(max(transaction_date), TIMESTAMP '1970-01-01') AS mark FROM stored_transactions
),
inserted_transactions AS (
    SELECT *, TIMESTAMP '2024-11-01 06:00:00' AS loaded_at
    FROM valid_transactions ANTI JOIN stored_transactions USING (transaction_id)
    WHERE transaction_date > (SELECT mark FROM stored_mark)
    QUALIFY arrival = min(arrival) OVER (PARTITION BY transaction_id)
),

-- The quality rules, and their violations when the feed is checked whole or batch by batch.
rules(rule_no, rule, column_name, issue_line) AS (
    VALUES
        (1, 'null_transaction_id', 'transaction_id', 'NULL values in transaction_id: {} rows'),
        (2, 'null_account_id', 'account_id', 'NULL values in account_id: {} rows'),
        (3, 'null_transaction_date', 'transaction_date', 'NULL values in transaction_date: {} rows'),
        (4, 'null_amount', 'amount', 'NULL values in amount: {} rows'),
        (5, 'null_transaction_type', 'transaction_type', 'NULL values in transaction_type: {} rows'),
        (6, 'duplicate_transaction_id', 'transaction_id', 'Duplicate transaction_ids: {}'),
        (7, 'negative_amount', 'amount', 'Negative amounts: {} rows'),
        (8, 'invalid_transaction_type', 'transaction_type', 'Invalid transaction_type values: {} rows'),
        (9, 'future_transaction_date', 'transaction_date', 'Future-dated transactions: {} rows'),
        (10, 'unreadable_transaction_date', 'transaction_date', NULL)
),
checked_cells AS (
    SELECT 'feed' AS scope, TIMESTAMP '2024-11-01 06:00:00' AS run_time, * FROM cells
    UNION ALL
    SELECT 'batch', batch_date + INTERVAL 6 HOUR, * FROM cells
),
rule_violations AS (
    SELECT scope, batch_date, record_no, rule_no, rule, issue_line, raw
    FROM checked_cells JOIN rules USING (column_name)
    WHERE entity = 'transactions'
    QUALIFY CASE rule_no
        WHEN 6 THEN row_number() OVER (PARTITION BY scope, run_time, rule_no, typed ORDER BY batch_date, record_no) > 1
        WHEN 7 THEN TRY_CAST(typed AS DECIMAL(12, 2)) < 0
        WHEN 8 THEN typed IS NULL OR typed NOT IN ('DEBIT', 'CREDIT')
        WHEN 9 THEN TRY_CAST(typed AS TIMESTAMP) > run_time
        WHEN 10 THEN fault = 'unreadable'
        ELSE missing
    END
),

signed_transactions AS (
    SELECT *, CASE transaction_type WHEN 'CREDIT' THEN amount WHEN 'DEBIT' THEN -amount END AS signed_amount
    FROM stored_transactions
)
