-- Clean rows numbered as they take effect under the 24-hour hold.
SELECT
    *,
    client AS account,
    CASE WHEN kind = 'withdraw' THEN ts + INTERVAL 24 HOUR ELSE ts END AS effective_at,
    row_number() OVER (PARTITION BY client ORDER BY effective_at, kind <> 'withdraw', seq) AS pos
FROM $input
