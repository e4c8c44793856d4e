-- Usable Float/Double samples above the HighAlarm property limit of an owner.
WITH v AS (
  SELECT node_id, timestamp, quality, value_type, CASE WHEN value_type = 'Boolean' THEN CAST(v_bool AS DOUBLE)
       WHEN value_type IN ('Int32', 'Int64', 'UInt16', 'UInt32', 'UInt64') THEN CAST(v_int AS DOUBLE)
       WHEN value_type IN ('Float', 'Double') THEN v_double END AS value
  FROM tag_samples
  QUALIFY row_number() OVER (PARTITION BY node_id, timestamp ORDER BY seq DESC) = 1
),
u AS (SELECT * FROM v WHERE (quality >> 30) = 0 AND value IS NOT NULL AND NOT isnan(value) AND value_type IN ('Float', 'Double')),
owners AS (SELECT DISTINCT source AS equipment, target AS node_id FROM address_refs WHERE reftype = 'i=47'),
limits AS (
  SELECT DISTINCT r.source AS equipment, TRY_CAST(n.value AS DOUBLE) AS limit_value
  FROM address_refs r JOIN address_nodes n ON n.nodeid = r.target
  WHERE r.reftype = 'i=46' AND r.target = r.source || '.HighAlarm'
)
SELECT u.node_id, u.timestamp, u.value, l.limit_value, o.equipment
FROM u JOIN owners o ON o.node_id = u.node_id JOIN limits l ON l.equipment = o.equipment
WHERE l.limit_value IS NOT NULL AND NOT isnan(l.limit_value) AND u.value > l.limit_value
