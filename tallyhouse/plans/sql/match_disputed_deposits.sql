SELECT
    claim.seq, claim.client, claim.tx, claim.kind,
    deposit.seq AS deposit_seq, deposit.effective_at AS deposited_at, deposit.amount AS deposit_amount
FROM $journal AS claim
LEFT JOIN $applied AS deposit
    ON deposit.kind = 'deposit' AND deposit.client = claim.client AND deposit.tx = claim.tx AND deposit.pos < claim.pos
WHERE claim.kind IN ('dispute', 'resolve', 'chargeback')
