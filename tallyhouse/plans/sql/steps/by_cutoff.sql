-- For the end of every month with deliveries, the rows that were received and effective by then.
SELECT
    held.* EXCLUDE (account, pos),
    cutoff,
    epoch(cutoff) || '/' || client AS account,
    row_number() OVER (PARTITION BY cutoff, client ORDER BY held.pos) AS pos
FROM $held($clean) AS held
JOIN (
    SELECT DISTINCT
        (date_trunc('month', received_at AT TIME ZONE 'UTC') + INTERVAL 1 MONTH) AT TIME ZONE 'UTC' AS cutoff
    FROM payment_feed
) ON received_at < cutoff AND effective_at < cutoff
