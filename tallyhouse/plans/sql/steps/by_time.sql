-- Clean rows numbered by their senders' times, with no hold.
SELECT *, client AS account, row_number() OVER (PARTITION BY client ORDER BY ts, seq) AS pos FROM $clean
