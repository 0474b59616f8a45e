SELECT
    *,
    file_seq - lag(file_seq, 1, 0) OVER w - 1 AS missing_before,
    coalesce(min(first_landed_at) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) < first_landed_at, false)
        AS out_of_order
FROM (
    SELECT
        connection_id, file_seq,
        count(*) AS copies,
        count(DISTINCT coalesce(content, '')) AS versions,
        min(landed_at) AS first_landed_at
    FROM partner_files
    WHERE file_seq > 0
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY connection_id ORDER BY file_seq)
