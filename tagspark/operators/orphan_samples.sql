-- History tags with no node row of the same id.
SELECT node_id, count(*) AS rows, max(timestamp) AS last_ts
FROM tag_samples
WHERE node_id NOT IN (SELECT nodeid FROM address_nodes)
GROUP BY node_id
