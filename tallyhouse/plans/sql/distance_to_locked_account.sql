SELECT origin AS client, hops, reached.client AS nearest_locked
FROM $distances AS reached
WHERE reached.client IN (SELECT client FROM $journal WHERE locked)
QUALIFY row_number() OVER (PARTITION BY origin ORDER BY hops, reached.client) = 1 AND hops > 0
