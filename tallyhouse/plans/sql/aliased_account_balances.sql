SELECT
    client, available, held, total, locked,
    (SELECT count(*) FROM $aliased_journal WHERE recovered AND client = closing.client) AS recovered_rows
FROM $closing($aliased_journal) AS closing
