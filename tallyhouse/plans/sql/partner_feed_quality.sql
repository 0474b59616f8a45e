SELECT
    feed.partner_id,
    date_trunc('week', feed.received_at AT TIME ZONE 'UTC')::DATE AS week_start,
    coalesce(feed.partner_id IN (SELECT partner_id FROM partners), false) AS listed,
    count(*) AS delivered,
    count(*) - count(DISTINCT seq) AS redelivered,
    count(DISTINCT seq) FILTER (reason = 'bad_key') AS bad_key,
    count(DISTINCT seq) FILTER (reason = 'bad_amount') AS bad_amount,
    count(DISTINCT seq) FILTER (reason = 'unknown_type') AS unknown_type,
    count(DISTINCT seq) FILTER (reason IS NULL) AS clean,
    count(DISTINCT seq) FILTER (reason IS NULL AND feed.received_at > feed.ts + INTERVAL 24 HOUR) AS late,
    count(DISTINCT seq) FILTER (reason IS NULL AND feed.received_at < feed.ts) AS early
FROM payment_feed AS feed
JOIN $checked($feed_once) USING (seq)
GROUP BY 1, 2
