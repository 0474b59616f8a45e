-- Clean rows numbered under each of six holds.
SELECT
    *,
    setting || '/' || client AS account,
    row_number() OVER (
        PARTITION BY setting, client
        ORDER BY
            setting = 'end_of_input' AND kind = 'withdraw',
            epoch_us(ts) + CASE WHEN kind = 'withdraw' THEN hold_ms * 1000::BIGINT ELSE 0 END,
            NOT (kind = 'withdraw' AND hold_ms > 0),
            seq
    ) AS pos
FROM (
    SELECT
        *,
        unnest(['none', '1ms', '1h', '24h', '7d', 'end_of_input']) AS setting,
        unnest([0, 1, 3600000, 86400000, 604800000, 0]) AS hold_ms
    FROM $clean
)
