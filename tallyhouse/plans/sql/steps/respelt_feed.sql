-- The feed with the known other spellings of a type replaced.
SELECT feed.* REPLACE (coalesce(alias.kind, feed.type) AS type), alias.kind IS NOT NULL AS recovered
FROM $feed_once AS feed
JOIN $checked($feed_once) AS checked USING (seq)
LEFT JOIN type_aliases AS alias
    ON checked.reason = 'unknown_type'
    AND alias.spelling = checked.kind
    AND alias.kind IN ('deposit', 'withdraw', 'dispute', 'resolve', 'chargeback')
