-- The transactions of all files, numbered under a hold of one millisecond.
SELECT
    * EXCLUDE (pos),
    client AS account,
    row_number() OVER (
        PARTITION BY client
        ORDER BY
            epoch_us(landed_at) + CASE WHEN kind = 'withdraw' THEN 1000 ELSE 0 END, kind <> 'withdraw', file_id, row_no
    ) AS pos
FROM $file_log
