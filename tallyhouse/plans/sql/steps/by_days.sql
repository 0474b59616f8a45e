-- The rows of clients that were ever overdrawn, numbered under each hold of 2 to 30 days.
SELECT
    *,
    days || '/' || client AS account,
    row_number() OVER (
        PARTITION BY days, client
        ORDER BY epoch_us(ts) + CASE WHEN kind = 'withdraw' THEN days * 86400000000 ELSE 0 END, kind <> 'withdraw', seq
    ) AS pos
FROM (SELECT *, unnest(range(2, 31)) AS days FROM $clean)
WHERE client IN (SELECT client FROM $journal WHERE available < 0)
