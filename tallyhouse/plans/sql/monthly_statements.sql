SELECT
    client, month_start,
    lag(closing_total, 1, 0) OVER (PARTITION BY client ORDER BY month_start) AS opening_total,
    coalesce(flows.deposited, 0)::DECIMAL(28, 4) AS deposited,
    coalesce(flows.withdrawn, 0)::DECIMAL(28, 4) AS withdrawn,
    coalesce(flows.charged_back, 0)::DECIMAL(28, 4) AS charged_back,
    closing_total, closing_held, average_total
FROM (
    SELECT
        client,
        date_trunc('month', day)::DATE AS month_start,
        max_by(total, day) AS closing_total,
        max_by(held, day) AS closing_held,
        avg(coalesce(total, 0)) AS average_total
    FROM $day_ends
    GROUP BY ALL
)
LEFT JOIN (
    SELECT
        client,
        date_trunc('month', effective_at AT TIME ZONE 'UTC')::DATE AS month_start,
        sum(moved) FILTER (kind = 'deposit') AS deposited,
        sum(moved) FILTER (kind = 'withdraw') AS withdrawn,
        sum(moved) FILTER (kind = 'chargeback') AS charged_back
    FROM $journal
    GROUP BY ALL
) AS flows USING (client, month_start)
