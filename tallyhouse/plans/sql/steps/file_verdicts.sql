-- The verdict on every file's header.
SELECT
    file_id,
    CASE
        WHEN fields IS NULL THEN 'empty'
        WHEN absent <> [] THEN 'missing_columns'
        WHEN len(fields) > 4 THEN 'extra_columns'
        WHEN fields <> ['type', 'client', 'tx', 'amount'] THEN 'wrong_order'
        ELSE 'ok'
    END AS verdict,
    coalesce(array_to_string(absent, ','), '') AS missing
FROM (
    SELECT
        file_id, fields,
        list_filter(['type', 'client', 'tx', 'amount'], lambda n: NOT list_contains(coalesce(fields, []), n)) AS absent
    FROM partner_files
    LEFT JOIN (
        SELECT file_id, list_transform(string_split(line, ','), lambda n: regexp_replace(n, '^"(.*)"$', '\1')) AS fields
        FROM $file_lines
        WHERE row_no = 0
    ) USING (file_id)
)
