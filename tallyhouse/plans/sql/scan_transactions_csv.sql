SELECT file_id, row_no, type, client, tx, amount, malformed FROM $file_rows
