-- Raw rows with their kind, their booked amount and the reason for rejecting them, if any.
SELECT
    raw.* EXCLUDE (amount),
    regexp_replace(type, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS kind,
    CASE kind WHEN 'deposit' THEN cut WHEN 'withdraw' THEN rounded END AS amount,
    status, parsed, rest, goes_up,
    CASE
        WHEN client IS NULL OR tx IS NULL OR client < 0 OR tx < 0 THEN 'bad_key'
        WHEN status = 'bad' THEN 'bad_amount'
        WHEN kind IN ('deposit', 'withdraw', 'dispute', 'resolve', 'chargeback') THEN NULL
        ELSE 'unknown_type'
    END AS reason
FROM $input AS raw
JOIN $amounts($input) AS amounts ON raw.amount IS NOT DISTINCT FROM amounts.text
