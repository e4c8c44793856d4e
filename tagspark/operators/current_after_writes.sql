-- Current snapshot after the accepted current-value writes (now = 2025-04-01T01:00:00Z):
-- the highest accepted write_id per node replaces or adds that node's row, with seq = write_id.
WITH w AS (SELECT *, trim(node_id) AS k FROM value_writes WHERE target = 'current'),
v AS (
  SELECT nodeid, accesslevel,
         CASE datatype WHEN 'i=1' THEN 'Boolean' WHEN 'i=5' THEN 'UInt16' WHEN 'i=6' THEN 'Int32' WHEN 'i=7' THEN 'UInt32'
                       WHEN 'i=8' THEN 'Int64' WHEN 'i=9' THEN 'UInt64' WHEN 'i=10' THEN 'Float' WHEN 'i=11' THEN 'Double'
                       WHEN 'i=12' THEN 'String' END AS expected
  FROM address_nodes WHERE nodeclass = 2
),
ok AS (
  SELECT w.k AS node_id, COALESCE(w.timestamp, TIMESTAMPTZ '2025-04-01 01:00:00+00') AS timestamp, w.quality,
         w.value_type, w.v_bool, w.v_int, w.v_double, w.v_string, w.write_id AS seq
  FROM w JOIN v ON v.nodeid = w.k
  WHERE w.node_id IS NOT NULL AND v.accesslevel IS NOT NULL AND (v.accesslevel & 2) <> 0
    AND (w.value_type = 'Null' OR w.value_type IS NOT DISTINCT FROM v.expected)
  QUALIFY row_number() OVER (PARTITION BY w.k ORDER BY w.write_id DESC) = 1
)
SELECT node_id, timestamp, quality, value_type, v_bool, v_int, v_double, v_string, seq FROM ok
UNION ALL
SELECT c.node_id, c.timestamp, c.quality, c.value_type, c.v_bool, c.v_int, c.v_double, c.v_string, c.seq
FROM current_values c WHERE c.node_id NOT IN (SELECT node_id FROM ok)
