SELECT
    dispute.seq AS dispute_seq, deposit.seq AS deposit_seq, client, tx, deposit.amount,
    deposit.ts AS deposited_at, dispute.ts AS disputed_at
FROM $timely AS deposit
JOIN $timely AS dispute USING (client, tx)
WHERE deposit.kind = 'deposit' AND deposit.amount > 0 AND dispute.kind = 'dispute'
    AND dispute.ts BETWEEN deposit.ts AND deposit.ts + INTERVAL 72 HOUR
