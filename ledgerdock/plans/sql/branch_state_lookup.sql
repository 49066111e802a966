SELECT
    bsb,
    branch_state,
    branch_state IS NOT NULL AS known,
    (SELECT count(*) FROM stored_accounts a WHERE a.bsb = codes.bsb) AS accounts,
    (SELECT count(*) FROM stored_transactions t WHERE t.bsb = codes.bsb) AS transactions,
    (SELECT coalesce(sum(amount), 0) FROM stored_transactions t WHERE t.bsb = codes.bsb)::DECIMAL(22, 2) AS amount_total
FROM (SELECT bsb FROM branch_codes UNION SELECT bsb FROM stored_accounts UNION SELECT bsb FROM stored_transactions) codes
LEFT JOIN branch_codes USING (bsb)
