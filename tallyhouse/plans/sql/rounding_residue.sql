SELECT
    partner_id, kind,
    count(*) AS row_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 4) AS booked,
    count(*) FILTER (units > 0) AS rounded_down,
    count(*) FILTER (units < 0) AS rounded_up,
    (sum(units)::DECIMAL(38, 0) * 0.000000000000000001)::DECIMAL(38, 18) AS residue
FROM (
    SELECT *, rest - CASE WHEN kind = 'withdraw' AND goes_up THEN 100000000000000 ELSE 0 END AS units
    FROM $accepted($feed_once)
    WHERE kind IN ('deposit', 'withdraw') AND seq IN (SELECT seq FROM $applied)
)
GROUP BY ALL
