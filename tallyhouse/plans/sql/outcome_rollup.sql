SELECT
    (3 - grouping(month_start) - grouping(kind) - grouping(outcome))::INTEGER AS depth,
    month_start, kind, outcome,
    count(*) AS row_count,
    count(DISTINCT client) AS client_count,
    coalesce(sum(moved), 0)::DECIMAL(28, 4) AS moved
FROM (SELECT *, date_trunc('month', effective_at AT TIME ZONE 'UTC')::DATE AS month_start FROM $journal)
GROUP BY ROLLUP (month_start, kind, outcome)
HAVING count(*) > 0
