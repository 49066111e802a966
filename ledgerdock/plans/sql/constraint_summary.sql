WITH counts AS (
    SELECT
        entity,
        column_name,
        count(record_no) AS total_rows,
        if(f.required, count(*) FILTER (fault = 'missing'), NULL) AS not_null,
        if(f.max_length IS NOT NULL, count(*) FILTER (fault = 'too_long'), NULL) AS max_length,
        if(f.kind <> 'string', count(*) FILTER (fault = 'unreadable'), NULL) AS readable,
        if(f.position = 1, count(typed) - count(DISTINCT typed), NULL) AS "unique"
    FROM source_fields f LEFT JOIN cells USING (entity, column_name)
    GROUP BY entity, column_name, f.required, f.max_length, f.kind, f.position
)
SELECT entity, column_name, check_name, violations, total_rows
FROM counts UNPIVOT (violations FOR check_name IN (not_null, max_length, readable, "unique"))
