SELECT client, available::VARCHAR AS available, held::VARCHAR AS held, total::VARCHAR AS total, locked
FROM $closing($journal)
