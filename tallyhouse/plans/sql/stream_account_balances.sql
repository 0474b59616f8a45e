SELECT
    client, available, held, total, locked,
    (SELECT count(*) FROM $replayed($by_arrival) WHERE outcome = 'applied' AND client = closing.client) AS applied_rows
FROM $closing($replayed($by_arrival)) AS closing
