-- Each applied deposit and withdrawal with the sum of its client's rows of that kind so far.
SELECT *, sum(amount) OVER (PARTITION BY client, kind ORDER BY pos) AS reach FROM $applied WHERE amount IS NOT NULL
