-- The data lines with their ids as numbers.
SELECT * REPLACE (
    TRY_CAST(regexp_extract(client, '^[\pZ\t-\r\x{85}]*\+?([0-9]+)[\pZ\t-\r\x{85}]*$', 1) AS BIGINT) AS client,
    TRY_CAST(regexp_extract(tx, '^[\pZ\t-\r\x{85}]*\+?([0-9]+)[\pZ\t-\r\x{85}]*$', 1) AS BIGINT) AS tx
)
FROM $file_rows
