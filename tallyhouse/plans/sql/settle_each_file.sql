SELECT file.file_id, status, client, available, held, total, locked
FROM (
    SELECT
        file_id,
        CASE
            WHEN verdict <> 'ok' THEN 'refused'
            WHEN file_id IN (SELECT file_id FROM $rejected_lines WHERE reason IN ('malformed_row', 'bad_key'))
                THEN 'aborted'
            ELSE 'settled'
        END AS status
    FROM $file_verdicts
) AS file
LEFT JOIN $closing($replayed($by_file)) AS closing ON closing.file_id = file.file_id AND status = 'settled'
