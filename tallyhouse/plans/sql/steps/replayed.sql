-- The journal of rows that have an `account` and a `pos`, starting with no accounts.
SELECT * FROM $replayed_from($input, $no_accounts($input))
