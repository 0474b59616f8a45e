SELECT
    seq, side, client, effective_at, book, moved AS amount,
    (
        sum(CASE side WHEN 'credit' THEN moved ELSE -moved END) OVER (PARTITION BY client, book ORDER BY pos)
    )::DECIMAL(28, 4) AS book_balance
FROM $applied
JOIN (
    VALUES
        ('deposit', 'debit', 'cash'), ('deposit', 'credit', 'available'),
        ('withdraw', 'debit', 'available'), ('withdraw', 'credit', 'cash'),
        ('dispute', 'debit', 'available'), ('dispute', 'credit', 'held'),
        ('resolve', 'debit', 'held'), ('resolve', 'credit', 'available'),
        ('chargeback', 'debit', 'held'), ('chargeback', 'credit', 'cash')
) AS books(kind, side, book) USING (kind)
