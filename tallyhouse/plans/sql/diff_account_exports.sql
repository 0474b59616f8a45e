SELECT
    coalesce(new.exported_at, old.next_at) AS exported_at,
    coalesce(new.client, old.client) AS client,
    CASE
        WHEN old.client IS NULL THEN 'added'
        WHEN new.client IS NULL THEN 'removed'
        WHEN new.locked > old.locked THEN 'locked'
        WHEN new.locked < old.locked THEN 'unlocked'
        WHEN new.available <> old.available OR new.held <> old.held THEN 'balance'
    END AS change,
    (coalesce(new.available, 0) - coalesce(old.available, 0))::DECIMAL(28, 4) AS available_change,
    (coalesce(new.held, 0) - coalesce(old.held, 0))::DECIMAL(28, 4) AS held_change,
    (coalesce(new.total, 0) - coalesce(old.total, 0))::DECIMAL(28, 4) AS total_change
FROM $export_accounts AS old
FULL JOIN $export_accounts AS new ON new.client = old.client AND new.exported_at = old.next_at
WHERE change IS NOT NULL AND coalesce(new.exported_at, old.next_at) > (SELECT min(exported_at) FROM account_exports)
