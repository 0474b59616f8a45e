SELECT
    client,
    row_number() OVER w AS period_no,
    status,
    min(effective_at) AS valid_from,
    lead(min(effective_at)) OVER w AS valid_to,
    min(available) AS lowest_available
FROM $status_runs
GROUP BY client, first_pos, status
WINDOW w AS (PARTITION BY client ORDER BY first_pos)
