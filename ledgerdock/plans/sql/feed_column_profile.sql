WITH commonest AS (
    SELECT entity, column_name, raw AS top_value, count(*) AS top_rows
    FROM cells
    WHERE NOT missing
    GROUP BY entity, column_name, raw
    QUALIFY row_number() OVER (PARTITION BY entity, column_name ORDER BY count(*) DESC, raw) = 1
)
SELECT
    entity,
    column_name,
    count(record_no) FILTER (raw IS NULL) AS null_rows,
    count(raw) FILTER (missing) AS marker_rows,
    count(raw) FILTER (NOT missing) AS value_rows,
    count(DISTINCT raw) FILTER (NOT missing) AS distinct_values,
    (min(length(raw)) FILTER (NOT missing))::INT AS min_length,
    (max(length(raw)) FILTER (NOT missing))::INT AS max_length,
    top_value,
    coalesce(top_rows, 0) AS top_rows
FROM source_fields
LEFT JOIN cells USING (entity, column_name)
LEFT JOIN commonest USING (entity, column_name)
GROUP BY ALL
