SELECT
    client, tx,
    count(*) AS attempts,
    credited.seq AS credited_seq,
    credited.amount,
    count(*) FILTER (entry.pos > credited.pos) AS repeats,
    count(*) FILTER (entry.pos > credited.pos AND entry.amount <> credited.amount) AS conflicting
FROM $journal AS entry
LEFT JOIN $applied AS credited USING (client, tx, kind)
WHERE kind = 'deposit'
GROUP BY ALL
