SELECT * FROM $file_log
