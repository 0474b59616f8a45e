-- The feed's clean rows.
SELECT seq, ts, received_at, partner_id, kind, client, tx, amount FROM $checked($feed_once) WHERE reason IS NULL
