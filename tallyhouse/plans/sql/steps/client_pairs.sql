-- Both directions of every link between two clients that share an id.
SELECT DISTINCT a.client AS one, b.client AS other
FROM $clean AS a
JOIN $clean AS b USING (tx)
WHERE a.client <> b.client
