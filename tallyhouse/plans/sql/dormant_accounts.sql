SELECT *
FROM (
    SELECT
        client, available, held, total, locked, last_active_at,
        ((SELECT epoch_us(max(effective_at)) FROM $journal) - epoch_us(last_active_at)) // 86400000000 AS idle_days
    FROM $closing($journal)
    JOIN (
        SELECT client, max(effective_at) AS last_active_at
        FROM $applied
        WHERE kind IN ('deposit', 'withdraw')
        GROUP BY client
    ) USING (client)
)
WHERE total > 0 AND idle_days >= 60
