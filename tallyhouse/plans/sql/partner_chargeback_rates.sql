SELECT
    partner_id,
    date_trunc('month', effective_at AT TIME ZONE 'UTC')::DATE AS month_start,
    partner_name,
    count(*) AS deposits,
    coalesce(sum(amount), 0)::DECIMAL(28, 4) AS deposited,
    count(disputed_at) AS disputed,
    count(charged_at) AS charged_back,
    disputed / deposits AS dispute_rate,
    charged_back / deposits AS chargeback_rate
FROM $deposit_fates
LEFT JOIN partners USING (partner_id)
GROUP BY 1, 2, 3
