-- Applied deposits with the times of their first applied dispute and chargeback.
SELECT
    deposit.*,
    (SELECT min(effective_at) FROM $applied WHERE kind = 'dispute' AND client = deposit.client AND tx = deposit.tx)
        AS disputed_at,
    (SELECT min(effective_at) FROM $applied WHERE kind = 'chargeback' AND client = deposit.client AND tx = deposit.tx)
        AS charged_at
FROM $applied AS deposit
WHERE kind = 'deposit'
