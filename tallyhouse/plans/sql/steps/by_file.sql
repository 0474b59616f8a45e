-- The transactions of each file by itself, with its withdrawals last.
SELECT
    * EXCLUDE (pos),
    file_id || '/' || client AS account,
    row_number() OVER (PARTITION BY file_id, client ORDER BY kind = 'withdraw', row_no) AS pos
FROM $file_log
