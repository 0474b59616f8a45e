SELECT
    seq, client, tx, amount, effective_at AS release_at,
    row_number() OVER w AS queue_pos,
    (sum(greatest(amount, 0)) OVER w)::DECIMAL(28, 4) AS queued_amount,
    (
        SELECT max_by(available, pos)
        FROM $journal
        WHERE client = pending.client AND effective_at <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
    ) AS available
FROM $held($clean) AS pending
WHERE kind = 'withdraw' AND ts <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
    AND effective_at > TIMESTAMPTZ '2025-04-01 00:00:00+00'
WINDOW w AS (PARTITION BY client ORDER BY ts, seq)
