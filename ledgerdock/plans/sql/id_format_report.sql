WITH formats(table_name, column_name, pattern) AS (
    VALUES
        ('stored_transactions', 'transaction_id', '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'),
        ('stored_transactions', 'account_id', 'ACC\d{7}'),
        ('stored_transactions', 'bsb', '\d{3}-\d{3}'),
        ('stored_transactions', 'account_number', '\d{10}'),
        ('stored_accounts', 'account_id', 'ACC\d{7}'),
        ('stored_accounts', 'customer_id', 'CUS\d{8}'),
        ('stored_accounts', 'bsb', '\d{3}-\d{3}'),
        ('stored_accounts', 'account_number', '\d{10}')
),
ids AS (
    SELECT 'stored_transactions' AS table_name, column_name, id
    FROM stored_transactions UNPIVOT (id FOR column_name IN (transaction_id, account_id, bsb, account_number))
    UNION ALL
    SELECT 'stored_accounts', column_name, id
    FROM stored_accounts UNPIVOT (id FOR column_name IN (account_id, customer_id, bsb, account_number))
),
checked AS (
    SELECT *, if(regexp_full_match(id, pattern), NULL, id) AS bad
    FROM formats LEFT JOIN ids USING (table_name, column_name)
)
SELECT
    table_name,
    column_name,
    count(id) AS total_rows,
    count(bad) AS violations,
    count(DISTINCT bad) AS distinct_bad,
    min(bad) AS example
FROM checked
GROUP BY ALL
