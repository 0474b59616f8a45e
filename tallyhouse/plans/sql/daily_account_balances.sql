SELECT
    client,
    (effective_at AT TIME ZONE 'UTC')::DATE AS balance_date,
    available, held, total, locked,
    min(available) OVER w AS lowest_available,
    count(*) OVER w AS applied_rows
FROM $applied
WINDOW w AS (PARTITION BY client, balance_date)
QUALIFY pos = max(pos) OVER w
