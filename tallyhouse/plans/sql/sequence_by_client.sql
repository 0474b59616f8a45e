SELECT
    seq, client,
    row_number() OVER w AS pos,
    lag(seq) OVER w AS previous_seq,
    greatest(0, max(epoch_us(ts)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us(ts)) AS behind_us
FROM $clean
WINDOW w AS (PARTITION BY client ORDER BY seq)
