SELECT
    dispute_seq, dispute.client, dispute.tx, deposit.seq AS deposit_seq, deposit.amount,
    count(*) AS withdrawals,
    coalesce(sum(payout.amount), 0)::DECIMAL(28, 4) AS withdrawn,
    least(deposit.amount, -dispute.available) AS uncovered,
    status
FROM $cases($journal)
JOIN $applied AS dispute ON dispute.seq = dispute_seq AND dispute.available < 0
JOIN $applied AS deposit ON deposit.kind = 'deposit' AND deposit.client = dispute.client AND deposit.tx = dispute.tx
JOIN $applied AS payout
    ON payout.kind = 'withdraw' AND payout.client = dispute.client AND payout.pos BETWEEN deposit.pos AND dispute.pos
GROUP BY ALL
