SELECT
    client, available, held, total, locked,
    (
        SELECT count(*)
        FROM $replayed($by_partner_hold)
        WHERE kind = 'withdraw' AND outcome = 'applied' AND client = closing.client
    ) AS paid
FROM $closing($replayed($by_partner_hold)) AS closing
