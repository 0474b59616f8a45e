-- The first deposit row of every client.
SELECT * FROM $journal WHERE kind = 'deposit' QUALIFY pos = min(pos) OVER (PARTITION BY client)
