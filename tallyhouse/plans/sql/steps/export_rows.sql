-- Exported rows with typed funds and a verdict.
WITH funds AS (SELECT text, cut FROM $amounts($export_texts) WHERE status = 'ok' AND rest = 0)
SELECT
    row_id, client, exported_at, a.cut AS available, h.cut AS held, t.cut AS total, locked,
    CASE
        WHEN client IS NULL OR client < 0 THEN 'bad_key'
        WHEN a.cut IS NULL OR h.cut IS NULL OR t.cut IS NULL THEN 'bad_amount'
        WHEN locked IS NULL THEN 'no_lock_flag'
        WHEN h.cut < 0 THEN 'negative_held'
        WHEN t.cut <> a.cut + h.cut THEN 'total_mismatch'
        ELSE 'ok'
    END AS verdict
FROM account_exports AS export
LEFT JOIN funds AS a ON a.text = export.available
LEFT JOIN funds AS h ON h.text = export.held
LEFT JOIN funds AS t ON t.text = export.total
