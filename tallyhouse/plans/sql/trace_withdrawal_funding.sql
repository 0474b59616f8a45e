SELECT
    payout.seq AS withdrawal_seq,
    deposit.seq AS deposit_seq,
    client,
    (
        least(payout.reach, deposit.reach) - greatest(payout.reach - payout.amount, deposit.reach - deposit.amount)
    )::DECIMAL(28, 4) AS amount,
    EXISTS (SELECT 1 FROM $applied WHERE kind = 'chargeback' AND client = deposit.client AND tx = deposit.tx)
        AS charged_back
FROM $money_line AS payout
JOIN $money_line AS deposit USING (client)
WHERE payout.kind = 'withdraw' AND deposit.kind = 'deposit'
    AND payout.reach - payout.amount < deposit.reach AND deposit.reach - deposit.amount < payout.reach
