SELECT * FROM $checked($input) WHERE reason IS NULL
