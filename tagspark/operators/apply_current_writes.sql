-- Status of each current-value write (now = 2025-04-01T01:00:00Z).
WITH w AS (SELECT *, trim(node_id) AS k FROM value_writes WHERE target = 'current'),
v AS (
  SELECT nodeid, accesslevel,
         CASE datatype WHEN 'i=1' THEN 'Boolean' WHEN 'i=5' THEN 'UInt16' WHEN 'i=6' THEN 'Int32' WHEN 'i=7' THEN 'UInt32'
                       WHEN 'i=8' THEN 'Int64' WHEN 'i=9' THEN 'UInt64' WHEN 'i=10' THEN 'Float' WHEN 'i=11' THEN 'Double'
                       WHEN 'i=12' THEN 'String' END AS expected
  FROM address_nodes WHERE nodeclass = 2
)
SELECT w.write_id, w.node_id, COALESCE(w.timestamp, TIMESTAMPTZ '2025-04-01 01:00:00+00') AS timestamp,
  CASE WHEN w.node_id IS NULL OR v.nodeid IS NULL THEN 'Error: BadNodeIdUnknown'
       WHEN v.accesslevel IS NULL OR (v.accesslevel & 2) = 0 THEN 'Error: BadNotWritable'
       WHEN w.value_type <> 'Null' AND w.value_type IS DISTINCT FROM v.expected THEN 'Error: BadTypeMismatch'
       ELSE 'OK' END AS status
FROM w LEFT JOIN v ON v.nodeid = w.k
