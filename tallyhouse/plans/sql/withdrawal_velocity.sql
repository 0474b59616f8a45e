SELECT
    seq, client, amount,
    count(*) FILTER (recent AND kind = 'withdraw') AS withdrawals,
    coalesce(sum(other_amount) FILTER (recent AND kind = 'withdraw'), 0)::DECIMAL(28, 4) AS withdrawn,
    count(*) FILTER (recent AND kind = 'deposit') AS deposits,
    coalesce(sum(other_amount) FILTER (recent AND kind = 'deposit'), 0)::DECIMAL(28, 4) AS deposited,
    max(ts) FILTER (kind = 'deposit') AS last_deposit_at
FROM (
    SELECT
        own.seq, client, own.amount, other.kind, other.ts, other.amount AS other_amount,
        epoch_us(own.ts) - epoch_us(other.ts) < 86400000000 AS recent
    FROM $clean AS own
    JOIN $clean AS other USING (client)
    WHERE own.kind = 'withdraw' AND own.amount > 0 AND other.amount > 0 AND other.ts <= own.ts
)
GROUP BY ALL
