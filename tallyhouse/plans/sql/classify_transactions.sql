SELECT * FROM $clean
