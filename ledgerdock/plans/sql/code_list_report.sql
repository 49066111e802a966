WITH coded AS (
    SELECT column_name, value FROM stored_transactions
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (transaction_type, merchant_state, channel, status))
    UNION ALL
    SELECT 'account_type', account_type FROM stored_accounts
)
SELECT
    column_name,
    value,
    count(*) AS row_count,
    CASE column_name
        WHEN 'transaction_type' THEN value IN ('DEBIT', 'CREDIT')
        WHEN 'merchant_state' THEN value IN ('NSW', 'VIC', 'QLD', 'WA', 'SA', 'TAS', 'ACT', 'NT')
        WHEN 'channel' THEN value IN ('EFTPOS', 'ATM', 'ONLINE', 'BPAY')
        WHEN 'status' THEN value IN ('SETTLED', 'PENDING', 'DECLINED')
        ELSE value IN ('SAVINGS', 'TRANSACTION', 'OFFSET')
    END IS TRUE AS known
FROM coded
GROUP BY column_name, value
