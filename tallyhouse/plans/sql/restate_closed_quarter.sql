SELECT
    client, late_rows,
    old.available AS closed_available, old.held AS closed_held, old.locked AS closed_locked,
    new.available AS restated_available, new.held AS restated_held, new.locked AS restated_locked,
    (old.available, old.held, old.locked) IS DISTINCT FROM (new.available, new.held, new.locked) AS changed
FROM (SELECT client, count(*) AS late_rows FROM $quarter_rows WHERE late GROUP BY client)
LEFT JOIN (SELECT * FROM $closing($replayed($quarter_rows)) WHERE NOT restated) AS old USING (client)
LEFT JOIN (SELECT * FROM $closing($replayed($quarter_rows)) WHERE restated) AS new USING (client)
