SELECT
    date_trunc('week', effective_at AT TIME ZONE 'UTC')::DATE AS week_start,
    age_weeks,
    count(*) AS deposits,
    count(*) FILTER (disputed_at <= effective_at + to_hours(168 * age_weeks)) AS disputed,
    count(*) FILTER (charged_at <= effective_at + to_hours(168 * age_weeks)) AS charged_back,
    coalesce(sum(amount) FILTER (charged_at <= effective_at + to_hours(168 * age_weeks)), 0)::DECIMAL(28, 4)
        AS charged_back_amount
FROM (SELECT *, unnest(range(1, 13))::INTEGER AS age_weeks FROM $deposit_fates)
GROUP BY ALL
