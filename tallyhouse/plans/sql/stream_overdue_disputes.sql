SELECT dispute_seq, client, tx, amount, opened_at, opened_at + INTERVAL 720 HOUR AS due_at
FROM $cases($replayed($held($timely)))
WHERE (closed_at IS NULL OR closed_at > due_at) AND due_at <= (SELECT max(ts) FROM $timely)
