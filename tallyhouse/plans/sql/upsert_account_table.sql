SELECT
    client,
    coalesce(new.available, old.available) AS available,
    coalesce(new.held, old.held) AS held,
    coalesce(new.total, old.total) AS total,
    coalesce(new.locked, old.locked) AS locked,
    CASE
        WHEN old.locked IS NULL THEN 'inserted'
        WHEN new.available <> old.available OR new.held <> old.held OR new.locked <> old.locked THEN 'updated'
        ELSE 'unchanged'
    END AS change
FROM $stored_accounts AS old
FULL JOIN $closing($replayed_from($held($clean), $opening_states)) AS new USING (client)
