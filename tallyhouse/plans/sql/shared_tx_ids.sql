SELECT
    tx,
    count(DISTINCT client) AS client_count,
    count(*) FILTER (kind = 'deposit') AS deposit_rows,
    count(*) FILTER (kind = 'withdraw') AS withdraw_rows,
    coalesce(sum(moved) FILTER (kind = 'deposit'), 0)::DECIMAL(28, 4) AS credited,
    min_by(client, seq) AS first_client
FROM $journal
WHERE kind IN ('deposit', 'withdraw')
GROUP BY tx
HAVING client_count > 1 OR count(DISTINCT kind) > 1
