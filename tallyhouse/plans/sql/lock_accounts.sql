SELECT
    client, lock.seq AS lock_seq, lock.effective_at AS locked_at, lock.tx, lock.moved AS amount,
    count(*) FILTER (entry.outcome = 'account_locked' AND entry.kind = 'deposit') AS blocked_deposits,
    count(*) FILTER (entry.outcome = 'account_locked' AND entry.kind = 'withdraw') AS blocked_withdrawals,
    count(*) FILTER (entry.outcome = 'applied' AND entry.kind = 'chargeback' AND entry.pos > lock.pos)
        AS later_chargebacks
FROM (SELECT * FROM $journal WHERE locked QUALIFY pos = min(pos) OVER (PARTITION BY client)) AS lock
JOIN $journal AS entry USING (client)
GROUP BY ALL
