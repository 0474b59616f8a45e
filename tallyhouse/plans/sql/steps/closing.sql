-- The last journal row of every account.
SELECT * FROM $input WHERE outcome <> 'no_account' QUALIFY pos = max(pos) OVER (PARTITION BY account)
