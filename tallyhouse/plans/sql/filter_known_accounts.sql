SELECT
    entry.seq, client, entry.kind,
    CASE
        WHEN entry.outcome <> 'no_account' THEN 'known'
        WHEN opening.pos IS NULL THEN 'never_opened'
        ELSE 'too_early'
    END AS standing,
    opening.effective_at AS opened_at
FROM $journal AS entry
LEFT JOIN $openings AS opening USING (client)
WHERE entry.kind <> 'deposit'
