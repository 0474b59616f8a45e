-- The data lines that are no transactions.
SELECT file_id, row_no, CASE WHEN malformed THEN 'malformed_row' ELSE checked.reason END AS reason, line
FROM $checked($keyed_file_rows) AS checked
WHERE checked.reason IS NOT NULL
