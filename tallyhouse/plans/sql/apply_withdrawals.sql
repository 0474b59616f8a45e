SELECT
    seq, client, tx, amount, ts + INTERVAL 24 HOUR AS released_at, outcome, available_before,
    CASE WHEN outcome = 'insufficient_funds' THEN amount - available_before END::DECIMAL(28, 4) AS shortfall
FROM (SELECT *, lag(available) OVER (PARTITION BY client ORDER BY pos) AS available_before FROM $journal)
WHERE kind = 'withdraw'
