SELECT
    setting,
    count(*) FILTER (kind = 'withdraw' AND outcome = 'applied') AS paid,
    coalesce(sum(moved) FILTER (kind = 'withdraw'), 0)::DECIMAL(28, 4) AS paid_amount,
    count(*) FILTER (outcome = 'insufficient_funds') AS unfunded,
    count(*) FILTER (is_last AND available < 0) AS overdrawn_accounts,
    coalesce(sum(-available) FILTER (is_last AND available < 0), 0)::DECIMAL(28, 4) AS overdraft,
    coalesce(sum(held) FILTER (is_last), 0)::DECIMAL(28, 4) AS held,
    count(*) FILTER (is_last AND locked) AS locked_accounts
FROM (SELECT unnest(['none', '1ms', '1h', '24h', '7d', 'end_of_input']) AS setting)
LEFT JOIN (SELECT *, pos = max(pos) OVER (PARTITION BY account) AS is_last FROM $replayed($by_setting)) USING (setting)
GROUP BY setting
