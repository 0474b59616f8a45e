SELECT
    month_start,
    CASE WHEN age >= 90 THEN 90 WHEN age >= 30 THEN 30 WHEN age >= 7 THEN 7 ELSE 0 END AS age_from,
    count(*) AS cases,
    count(DISTINCT client) AS accounts,
    coalesce(sum(amount), 0)::DECIMAL(28, 4) AS amount
FROM (
    SELECT *, (epoch_us(cutoff) - epoch_us(opened_at)) // 86400000000 AS age
    FROM (
        SELECT DISTINCT
            date_trunc('month', effective_at AT TIME ZONE 'UTC')::DATE AS month_start,
            (month_start + INTERVAL 1 MONTH) AT TIME ZONE 'UTC' AS cutoff
        FROM $journal
    )
    JOIN $cases($journal) ON opened_at < cutoff AND (closed_at IS NULL OR closed_at >= cutoff)
)
GROUP BY ALL
