-- Journal rows with their account's status and the position at which that status began.
SELECT *, max(pos) FILTER (begins) OVER (PARTITION BY client ORDER BY pos) AS first_pos
FROM (
    SELECT *, status IS DISTINCT FROM lag(status) OVER (PARTITION BY client ORDER BY pos) AS begins
    FROM (
        SELECT
            *,
            CASE
                WHEN locked THEN 'locked' WHEN available < 0 THEN 'overdrawn' WHEN held > 0 THEN 'disputed' ELSE 'good'
            END AS status
        FROM $journal
        WHERE outcome <> 'no_account'
    )
)
