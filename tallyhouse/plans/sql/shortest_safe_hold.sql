SELECT client, worst_available, safe_days, withdrawn, safe_withdrawn
FROM (
    SELECT
        client,
        min(available) AS worst_available,
        coalesce(sum(moved) FILTER (kind = 'withdraw'), 0)::DECIMAL(28, 4) AS withdrawn
    FROM $journal
    GROUP BY client
    HAVING worst_available < 0
)
LEFT JOIN (
    SELECT
        client,
        days::INTEGER AS safe_days,
        coalesce(sum(moved) FILTER (kind = 'withdraw'), 0)::DECIMAL(28, 4) AS safe_withdrawn
    FROM $replayed($by_days)
    GROUP BY client, days
    HAVING min(available) >= 0
    QUALIFY days = min(days) OVER (PARTITION BY client)
) USING (client)
