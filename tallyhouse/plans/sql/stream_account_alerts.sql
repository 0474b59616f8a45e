SELECT
    seq, client, tx, ts,
    CASE
        WHEN available < 0 AND lag(available) OVER w >= 0 THEN 'overdrawn'
        WHEN available >= 0 AND lag(available) OVER w < 0 THEN 'recovered'
        WHEN locked AND NOT lag(locked) OVER w THEN 'locked'
    END AS alert,
    available, total
FROM $replayed($by_arrival)
WINDOW w AS (PARTITION BY client ORDER BY pos)
QUALIFY alert IS NOT NULL
