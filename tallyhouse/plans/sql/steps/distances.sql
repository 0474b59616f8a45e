-- The number of links from every linked client to each client that it can reach, itself included.
WITH RECURSIVE reach(origin, client, hops) USING KEY (origin, client) AS (
    SELECT DISTINCT one, one, 0::BIGINT FROM $client_pairs
    UNION ALL
    SELECT DISTINCT reach.origin, other, reach.hops + 1
    FROM reach
    JOIN $client_pairs ON one = reach.client
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reach AS seen WHERE seen.origin = reach.origin AND seen.client = other)
)
SELECT * FROM reach
