SELECT
    seq, clean.client, clean.tx, clean.amount, effective_at AS released_at,
    coalesce(entry.outcome, 'too_late') AS outcome, available
FROM $clean AS clean
LEFT JOIN $replayed($held($timely)) AS entry USING (seq)
WHERE clean.kind = 'withdraw'
