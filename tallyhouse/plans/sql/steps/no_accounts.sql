-- The state of the input's accounts before their first row.
SELECT DISTINCT account, NULL::DECIMAL(28, 4) AS available, NULL::DECIMAL(28, 4) AS held, NULL::BOOLEAN AS locked
FROM $input
