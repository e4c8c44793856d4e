-- Tags that should record and did, and their samples, per folder and day of March 2025.
WITH RECURSIVE types AS (
  SELECT 'i=33' AS t UNION SELECT target FROM address_refs JOIN types ON source = t WHERE reftype = 'i=45'),
e AS (SELECT DISTINCT source, target FROM address_refs WHERE reftype IN (SELECT t FROM types)),
f AS (SELECT DISTINCT source AS folder FROM address_refs WHERE reftype = 'i=40' AND target = 'i=61'),
below AS (
  SELECT folder, target AS node FROM f JOIN e ON source = folder
  UNION SELECT folder, target FROM below JOIN e ON source = node),
m AS (SELECT folder, node AS node_id FROM below WHERE node IN (SELECT nodeid FROM address_nodes WHERE nodeclass = 2 AND historizing)),
v AS (SELECT node_id, timestamp, arg_max(quality, seq) AS q FROM tag_samples GROUP BY ALL),
d AS (SELECT node_id, CAST(timestamp AS DATE) AS day, count(*) AS n, count(*) FILTER (q >> 30 = 0) AS g FROM v GROUP BY ALL),
days AS (SELECT CAST(unnest(range(DATE '2025-03-01', DATE '2025-04-01', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT folder, days.day, count(*) AS expected_tags, count(n) AS reporting_tags,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS samples, CAST(coalesce(sum(g), 0) AS BIGINT) AS good_samples
FROM m CROSS JOIN days LEFT JOIN d ON d.node_id = m.node_id AND d.day = days.day
GROUP BY folder, days.day
