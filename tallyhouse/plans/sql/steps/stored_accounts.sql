-- Each client's latest good exported row.
SELECT client, available, held, total, locked
FROM $export_rows
WHERE verdict = 'ok'
QUALIFY row_number() OVER (PARTITION BY client ORDER BY exported_at DESC, row_id DESC) = 1
