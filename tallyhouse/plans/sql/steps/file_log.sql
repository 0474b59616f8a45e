-- The transactions of all files, numbered per client as they arrived.
SELECT
    file_id, row_no, partner_id, landed_at, kind, client, tx, amount,
    row_number() OVER (PARTITION BY client ORDER BY landed_at, file_id, row_no) AS pos
FROM $accepted($keyed_file_rows)
