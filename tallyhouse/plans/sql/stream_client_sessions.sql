SELECT
    client, started_at,
    max(ts) AS ended_at,
    count(*) FILTER (kind = 'deposit') AS deposits,
    count(*) FILTER (kind = 'withdraw') AS withdrawals,
    coalesce(sum(amount) FILTER (kind = 'deposit' AND amount > 0), 0)::DECIMAL(28, 4) AS deposited,
    coalesce(sum(amount) FILTER (kind = 'withdraw' AND amount > 0), 0)::DECIMAL(28, 4) AS withdrawn
FROM (
    SELECT *, max(ts) FILTER (begins) OVER (PARTITION BY client ORDER BY ts) AS started_at
    FROM (
        SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY client ORDER BY ts) + INTERVAL 30 MINUTE, true) AS begins
        FROM $timely
        WHERE kind IN ('deposit', 'withdraw')
    )
)
GROUP BY ALL
