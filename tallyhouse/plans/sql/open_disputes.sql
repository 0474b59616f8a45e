SELECT client, tx, dispute_seq, opened_at, amount FROM $cases($journal) WHERE status = 'open'
