-- Every account's balances at the end of every day, from its first month through the journal's last.
WITH dated AS (SELECT *, (effective_at AT TIME ZONE 'UTC')::DATE AS day FROM $journal),
calendar AS (
    SELECT
        client,
        unnest(generate_series(
            date_trunc('month', min(day)), (SELECT last_day(max(day)) FROM dated), INTERVAL 1 DAY
        ))::DATE AS day
    FROM dated
    WHERE outcome <> 'no_account'
    GROUP BY client
)
SELECT calendar.client, calendar.day, available, held, total, locked
FROM calendar
ASOF LEFT JOIN (SELECT * FROM dated QUALIFY pos = max(pos) OVER (PARTITION BY client, day)) AS last
    ON last.client = calendar.client AND calendar.day >= last.day
