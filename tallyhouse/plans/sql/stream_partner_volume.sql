SELECT
    date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    partner_id, kind, partner_name,
    count(*) AS row_count,
    coalesce(sum(timely.amount) FILTER (timely.amount > 0), 0)::DECIMAL(28, 4) AS amount
FROM $timely AS timely
LEFT JOIN partners USING (partner_id)
GROUP BY ALL
