SELECT
    day AS balance_date,
    coalesce(flows.deposited, 0)::DECIMAL(28, 4) AS deposited,
    coalesce(flows.withdrawn, 0)::DECIMAL(28, 4) AS withdrawn,
    coalesce(flows.disputed, 0)::DECIMAL(28, 4) AS disputed,
    coalesce(flows.resolved, 0)::DECIMAL(28, 4) AS resolved,
    coalesce(flows.charged_back, 0)::DECIMAL(28, 4) AS charged_back,
    coalesce(owed.available, 0)::DECIMAL(28, 4) AS available,
    coalesce(owed.held, 0)::DECIMAL(28, 4) AS held,
    coalesce(owed.total, 0)::DECIMAL(28, 4) AS total,
    coalesce(owed.accounts, 0) AS accounts,
    coalesce(owed.locked_accounts, 0) AS locked_accounts
FROM (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT (effective_at AT TIME ZONE 'UTC')::DATE AS day FROM $journal)
)
LEFT JOIN (
    SELECT
        (effective_at AT TIME ZONE 'UTC')::DATE AS day,
        sum(moved) FILTER (kind = 'deposit') AS deposited,
        sum(moved) FILTER (kind = 'withdraw') AS withdrawn,
        sum(moved) FILTER (kind = 'dispute') AS disputed,
        sum(moved) FILTER (kind = 'resolve') AS resolved,
        sum(moved) FILTER (kind = 'chargeback') AS charged_back
    FROM $journal
    GROUP BY ALL
) AS flows USING (day)
LEFT JOIN (
    SELECT
        day, sum(available) AS available, sum(held) AS held, sum(total) AS total,
        count(locked) AS accounts, count(*) FILTER (locked) AS locked_accounts
    FROM $day_ends
    GROUP BY day
) AS owed USING (day)
