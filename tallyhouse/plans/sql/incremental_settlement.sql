SELECT
    cutoff,
    CASE WHEN lag(client) OVER w IS NULL THEN 'inserted' ELSE 'updated' END AS change,
    client, available, held, total, locked
FROM $closing($replayed($by_cutoff))
WINDOW w AS (PARTITION BY client ORDER BY cutoff)
QUALIFY (available, held, locked) IS DISTINCT FROM lag((available, held, locked)) OVER w
