-- The applied disputes of a journal, each with the applied claim on its deposit that came next.
SELECT
    seq AS dispute_seq, client, tx,
    row_number() OVER (PARTITION BY client, tx ORDER BY pos) AS round_no,
    moved AS amount,
    effective_at AS opened_at,
    CASE next_kind WHEN 'resolve' THEN 'resolved' WHEN 'chargeback' THEN 'charged_back' ELSE 'open' END AS status,
    closed_seq, closed_at
FROM (
    SELECT *, lead(kind) OVER w AS next_kind, lead(seq) OVER w AS closed_seq, lead(effective_at) OVER w AS closed_at
    FROM $input
    WHERE outcome = 'applied' AND kind IN ('dispute', 'resolve', 'chargeback')
    WINDOW w AS (PARTITION BY client, tx ORDER BY pos)
)
WHERE kind = 'dispute'
