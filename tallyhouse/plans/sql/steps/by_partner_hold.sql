-- Clean rows numbered under the hold agreed with each withdrawal's sender.
SELECT
    clean.*,
    client AS account,
    CASE WHEN kind <> 'withdraw' THEN 0 WHEN dispute_window_ms >= 0 THEN dispute_window_ms ELSE 1 END AS hold_ms,
    row_number() OVER (PARTITION BY client ORDER BY epoch_us(ts) + hold_ms * 1000::HUGEINT, hold_ms = 0, seq) AS pos
FROM $clean AS clean
LEFT JOIN partners USING (partner_id)
