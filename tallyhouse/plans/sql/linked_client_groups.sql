SELECT
    origin AS client,
    min(member.client) AS group_id,
    count(*) AS group_size,
    count(lost) AS locked_members,
    coalesce(sum(lost), 0)::DECIMAL(28, 4) AS group_charged_back
FROM $distances AS member
LEFT JOIN (SELECT client, sum(moved) AS lost FROM $applied WHERE kind = 'chargeback' GROUP BY client) USING (client)
GROUP BY origin
