SELECT
    seq, client, tx, effective_at AS charged_at, moved AS amount,
    least(greatest(total_before, 0), moved)::DECIMAL(28, 4) AS covered,
    (moved - covered)::DECIMAL(28, 4) AS loss,
    row_number() OVER (PARTITION BY client, tx ORDER BY pos) AS times_charged
FROM (SELECT *, lag(total) OVER (PARTITION BY client ORDER BY pos) AS total_before FROM $journal)
WHERE kind = 'chargeback' AND outcome = 'applied'
