-- Every journal row with the difference that it made to the balances.
SELECT
    kind, seq, client, tx, effective_at, outcome,
    CAST(coalesce(available, 0) - coalesce(lag(available) OVER w, 0) AS DECIMAL(28, 4)) AS available_change,
    CAST(coalesce(held, 0) - coalesce(lag(held) OVER w, 0) AS DECIMAL(28, 4)) AS held_change,
    CAST(coalesce(total, 0) - coalesce(lag(total) OVER w, 0) AS DECIMAL(28, 4)) AS total_change
FROM $journal
WINDOW w AS (PARTITION BY client ORDER BY pos)
