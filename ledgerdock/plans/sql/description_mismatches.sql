SELECT
    transaction_id,
    description,
    merchant_name || ' - ' || channel AS expected_description,
    CASE
        WHEN description IS NULL THEN 'missing'
        WHEN starts_with(description, expected_description) THEN 'extra_text'
        ELSE 'different'
    END AS problem
FROM stored_transactions
WHERE expected_description IS NOT NULL AND description IS DISTINCT FROM expected_description
