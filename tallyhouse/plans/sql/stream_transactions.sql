SELECT file_id, row_no, kind, client, tx, amount FROM $file_log
