SELECT
    client,
    opening.partner_id,
    row_number() OVER (PARTITION BY opening.partner_id ORDER BY closing.available, client)::INTEGER AS place,
    -closing.available AS overdraft,
    overdrawn_since,
    closing.locked,
    closing.available / sum(closing.available) OVER (PARTITION BY opening.partner_id) AS overdraft_share
FROM $closing($journal) AS closing
JOIN $openings AS opening USING (client)
JOIN (
    SELECT client, max(entry.effective_at) AS overdrawn_since
    FROM $journal AS entry
    JOIN (SELECT client, pos + 1 AS pos FROM $journal WHERE available >= 0) USING (client, pos)
    WHERE entry.available < 0
    GROUP BY client
) USING (client)
WHERE closing.available < 0
QUALIFY place <= 10
