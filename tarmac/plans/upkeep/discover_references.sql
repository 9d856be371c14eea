-- Every pair of integer or of text columns in which the parent lacks at most a twentieth of the child's values.
-- Uses: stored_values
WITH held AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text, value, count(*) AS copies
    FROM stored_values JOIN information_schema.columns USING (table_name, column_name)
    WHERE data_type IN ('VARCHAR', 'INTEGER', 'BIGINT') AND value IS NOT NULL
    GROUP BY ALL
), sized AS (
    SELECT *, CAST(sum(copies) OVER own AS BIGINT) AS all_rows, count(*) OVER own AS all_values
    FROM held
    WINDOW own AS (PARTITION BY table_name, column_name)
)
SELECT child.table_name AS child_table, child.column_name AS child_column,
       parent.table_name AS parent_table, parent.column_name AS parent_column,
       min(child.all_rows) AS child_rows, CAST(child_rows - sum(child.copies) AS BIGINT) AS missing_rows,
       missing_rows / child_rows AS violation_rate, count(*) / min(parent.all_values) AS parent_coverage,
       bool_and(parent.all_rows = parent.all_values) AS parent_unique
FROM sized AS child JOIN sized AS parent USING (is_text, value)
WHERE child.table_name <> parent.table_name OR child.column_name <> parent.column_name
GROUP BY 1, 2, 3, 4
HAVING 20 * missing_rows <= child_rows
