-- The stored balances of every client of the feed, or nulls.
SELECT client AS account, available, held, locked
FROM (SELECT DISTINCT client FROM $clean)
LEFT JOIN $stored_accounts USING (client)
