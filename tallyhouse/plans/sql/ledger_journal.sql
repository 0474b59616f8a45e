SELECT seq, client, pos, effective_at, partner_id, kind, tx, amount, outcome, moved, available, held, total, locked
FROM $journal
