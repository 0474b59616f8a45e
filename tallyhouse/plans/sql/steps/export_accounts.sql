-- The row that counts for each client in each export, and the export that comes next.
SELECT *, (SELECT min(exported_at) FROM account_exports WHERE exported_at > export.exported_at) AS next_at
FROM $export_rows AS export
WHERE verdict = 'ok'
QUALIFY row_id = max(row_id) OVER (PARTITION BY exported_at, client)
