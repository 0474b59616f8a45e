SELECT * EXCLUDE (locked) FROM $export_rows
