SELECT
    client, tx,
    count(*) AS attempts,
    paid.seq AS paid_seq, paid.effective_at AS paid_at, paid.amount,
    count(*) FILTER (paid.pos IS NULL OR entry.pos < paid.pos) AS refused_before,
    count(*) FILTER (entry.outcome = 'duplicate_tx') AS duplicates,
    coalesce(sum(entry.amount) FILTER (entry.outcome = 'duplicate_tx' AND entry.amount > 0), 0)::DECIMAL(28, 4)
        AS duplicate_amount
FROM $journal AS entry
LEFT JOIN $applied AS paid USING (client, tx, kind)
WHERE kind = 'withdraw'
GROUP BY ALL
