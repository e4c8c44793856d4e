-- Daily mean of usable samples per owning equipment and tag name.
WITH v AS (
  SELECT node_id, timestamp, quality, CASE WHEN value_type = 'Boolean' THEN CAST(v_bool AS DOUBLE)
       WHEN value_type IN ('Int32', 'Int64', 'UInt16', 'UInt32', 'UInt64') THEN CAST(v_int AS DOUBLE)
       WHEN value_type IN ('Float', 'Double') THEN v_double END AS value
  FROM tag_samples
  QUALIFY row_number() OVER (PARTITION BY node_id, timestamp ORDER BY seq DESC) = 1
),
u AS (SELECT node_id, value, CAST(timezone('UTC', timestamp) AS DATE) AS day FROM v
      WHERE (quality >> 30) = 0 AND value IS NOT NULL AND NOT isnan(value)),
owners AS (SELECT DISTINCT source AS equipment, target AS node_id FROM address_refs WHERE reftype = 'i=47')
SELECT o.equipment, regexp_extract(u.node_id, '[^.]*$') AS tag_name, u.day, avg(u.value) AS avg_value, count(*) AS samples
FROM u JOIN owners o ON o.node_id = u.node_id
GROUP BY ALL
