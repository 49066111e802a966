SELECT
    rule_no,
    rule,
    (SELECT count(*) FROM rule_violations v WHERE scope = 'feed' AND v.rule_no = rules.rule_no) AS violations,
    (SELECT count(*) FROM transaction_feed) AS total_rows
FROM rules
