-- The first quarter's rows twice: as known at its close, and with the late ones.
SELECT
    * EXCLUDE (account, pos),
    restated || '/' || client AS account,
    row_number() OVER (PARTITION BY restated, client ORDER BY quarter.pos) AS pos
FROM (
    SELECT *, received_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00' AS late, unnest([false, true]) AS restated
    FROM $held($clean)
    WHERE effective_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'
) AS quarter
WHERE restated OR NOT late
