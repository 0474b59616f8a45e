-- The lines of every file that are not blank, numbered from 0, with their unwrapped fields.
SELECT
    file_id, partner_id, landed_at, line,
    row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS row_no,
    list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END
    ) AS fields
FROM (
    SELECT file_id, partner_id, landed_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines FROM partner_files
    )
)
WHERE NOT regexp_full_match(line, '[ \t]*')
