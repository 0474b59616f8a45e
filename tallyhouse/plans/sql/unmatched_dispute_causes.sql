SELECT
    dispute.seq, dispute.client, tx, dispute.partner_id,
    CASE
        WHEN bool_or(other.client = dispute.client AND other.kind = 'deposit' AND other.pos < dispute.pos)
            THEN 'deposit_refused'
        WHEN bool_or(other.client = dispute.client AND other.kind = 'deposit') THEN 'deposit_later'
        WHEN bool_or(other.client = dispute.client AND other.kind = 'withdraw') THEN 'own_withdrawal'
        WHEN bool_or(other.client <> dispute.client AND other.kind IN ('deposit', 'withdraw')) THEN 'other_client'
        ELSE 'unknown_tx'
    END AS cause
FROM $journal AS dispute
JOIN $journal AS other USING (tx)
WHERE dispute.kind = 'dispute' AND dispute.outcome IN ('no_account', 'unknown_deposit')
GROUP BY 1, 2, 3, 4
