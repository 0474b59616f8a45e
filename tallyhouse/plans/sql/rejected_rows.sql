SELECT * FROM $rejected_lines
