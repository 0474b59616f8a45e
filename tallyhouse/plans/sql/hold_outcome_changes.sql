SELECT seq, held.client, held.tx, held.amount, unheld.outcome AS outcome_without, held.outcome AS outcome_with
FROM $journal AS held
JOIN $replayed($by_time) AS unheld USING (seq)
WHERE held.outcome <> unheld.outcome
