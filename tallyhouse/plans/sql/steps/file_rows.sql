-- The data lines under a good header, with their fields as text.
SELECT
    file_id, row_no, partner_id, landed_at, line,
    len(fields) <> 4 AS malformed,
    CASE WHEN NOT malformed THEN nullif(fields[1], '') END AS type,
    CASE WHEN NOT malformed THEN nullif(fields[2], '') END AS client,
    CASE WHEN NOT malformed THEN nullif(fields[3], '') END AS tx,
    CASE WHEN NOT malformed THEN nullif(fields[4], '') END AS amount
FROM $file_lines
WHERE row_no > 0 AND file_id IN (SELECT file_id FROM $file_verdicts WHERE verdict = 'ok')
