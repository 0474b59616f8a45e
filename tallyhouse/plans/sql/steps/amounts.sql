-- The reading of every distinct text in the column `amount` of the input.
SELECT
    amount AS text,
    CASE WHEN coalesce(amount, '') = '' THEN 'missing' WHEN readable THEN 'ok' ELSE 'bad' END AS status,
    TRY_CAST(CASE status WHEN 'missing' THEN '0' WHEN 'ok' THEN plain END AS DECIMAL(38, 18)) AS parsed,
    TRY_CAST(regexp_extract(CAST(parsed AS VARCHAR), '^.*\..{4}') AS DECIMAL(28, 4)) AS cut,
    CAST(right(CAST(parsed AS VARCHAR), 14) AS BIGINT) AS rest,
    rest > 5e13 OR (rest = 5e13 AND right(CAST(cut AS VARCHAR), 1) IN ('1', '3', '5', '7', '9')) AS goes_up,
    CAST(cut + CASE WHEN goes_up THEN sign(parsed) * 0.0001 ELSE 0 END AS DECIMAL(28, 4)) AS rounded
FROM (
    SELECT
        amount,
        regexp_replace(amount, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS trimmed,
        regexp_extract(trimmed, '^[^0-9]*') || replace(regexp_replace(trimmed, '^[^0-9]*', ''), '_', '') AS plain,
        regexp_full_match(plain, '[+-]?[0-9]{0,20}(\.[0-9]{0,18})?') AND regexp_matches(plain, '[0-9]') AS readable
    FROM (SELECT DISTINCT amount FROM $input)
)
