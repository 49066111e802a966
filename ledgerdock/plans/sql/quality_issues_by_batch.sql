WITH lines AS (
    SELECT batch_date, rule_no, format(issue_line, count(*)) AS line
    FROM rule_violations
    WHERE scope = 'batch'
    GROUP BY batch_date, rule_no, issue_line
)
SELECT
    batch_date,
    total_rows,
    count(line)::INT AS issue_count,
    string_agg(line, chr(10) ORDER BY rule_no) AS quality_issues,
    if(count(line) = 0, 'SUCCESS', 'SUCCESS_WITH_WARNINGS') AS status
FROM (SELECT batch_date, count(*) AS total_rows FROM transaction_feed GROUP BY batch_date)
LEFT JOIN lines USING (batch_date)
GROUP BY batch_date, total_rows
