SELECT
    client, seq AS opened_seq, pos AS opened_pos, effective_at AS opened_at, partner_id,
    (SELECT min(effective_at) FROM $applied WHERE kind = 'deposit' AND client = opening.client) AS funded_at
FROM $openings AS opening
