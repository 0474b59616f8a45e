SELECT
    client, kind, tx,
    count(*) FILTER (on_feed) AS feed_rows,
    count(*) FILTER (NOT on_feed) AS file_rows,
    min_by(amount, place) FILTER (on_feed) AS feed_amount,
    min_by(amount, place) FILTER (NOT on_feed) AS file_amount,
    CASE
        WHEN file_rows = 0 THEN 'feed_only'
        WHEN feed_rows = 0 THEN 'files_only'
        WHEN feed_amount = file_amount THEN 'matched'
        ELSE 'amount_differs'
    END AS status
FROM (
    SELECT client, kind, tx, amount, seq AS place, true AS on_feed FROM $clean
    UNION ALL
    SELECT client, kind, tx, amount, pos, false FROM $file_log
)
WHERE kind IN ('deposit', 'withdraw') AND client IN (SELECT client FROM $file_log)
GROUP BY client, kind, tx
