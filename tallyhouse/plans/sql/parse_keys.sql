SELECT file_id, row_no, client, tx, coalesce(client < 65536 AND tx < 4294967296, false) AS fits_narrow
FROM $keyed_file_rows
WHERE NOT malformed
