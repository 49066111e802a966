WITH delivered AS (
    SELECT batch_date, column_name, [value] AS boxed, count(*) AS n
    FROM valid_transactions UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (transaction_type, merchant_category, merchant_state, channel, status)
    )
    GROUP BY ALL
),
history AS (
    SELECT column_name, [value] AS boxed, count(*) AS m
    FROM stored_transactions UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (transaction_type, merchant_category, merchant_state, channel, status)
    )
    GROUP BY ALL
),
paired AS (
    SELECT *, (sum(n) OVER sides)::BIGINT AS records, sum(m) OVER sides AS stored
    FROM delivered
    FULL JOIN (SELECT unnest((SELECT list(DISTINCT batch_date) FROM delivered)) AS batch_date, * FROM history)
        USING (batch_date, column_name, boxed)
    WINDOW sides AS (PARTITION BY batch_date, column_name)
)
SELECT
    batch_date,
    column_name,
    records,
    sum(abs(coalesce(n, 0) / records - coalesce(m, 0) / stored)) / 2 AS distance,
    count(*) FILTER (m IS NULL AND boxed[1] IS NOT NULL) AS new_values
FROM paired
GROUP BY ALL
