SELECT
    seq, client, kind, effective_at, pos,
    (
        SELECT count(*)
        FROM $held($clean) AS other
        WHERE own.kind = 'withdraw' AND other.client = own.client AND other.pos < own.pos
            AND (other.ts > own.ts OR (other.ts = own.ts AND other.seq > own.seq))
    ) AS overtaken_by
FROM $held($clean) AS own
