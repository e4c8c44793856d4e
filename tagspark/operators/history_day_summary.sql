-- Per tag and UTC day: the newest sample, and the first and last usable values.
WITH v AS (
  SELECT *, CASE WHEN value_type = 'Boolean' THEN CAST(v_bool AS DOUBLE)
       WHEN value_type IN ('Int32', 'Int64', 'UInt16', 'UInt32', 'UInt64') THEN CAST(v_int AS DOUBLE)
       WHEN value_type IN ('Float', 'Double') THEN v_double END AS value,
       CAST(timezone('UTC', timestamp) AS DATE) AS day
  FROM tag_samples
  QUALIFY row_number() OVER (PARTITION BY node_id, timestamp ORDER BY seq DESC) = 1
),
u AS (
  SELECT node_id, day, min(timestamp) AS first_usable, arg_min(value, timestamp) AS first_value,
         max(timestamp) AS last_usable, arg_max(value, timestamp) AS last_value
  FROM v WHERE (quality >> 30) = 0 AND value IS NOT NULL AND NOT isnan(value)
  GROUP BY node_id, day
),
n AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY node_id, day ORDER BY timestamp DESC) = 1)
SELECT n.node_id, n.day, n.timestamp, n.quality, n.value_type, n.v_bool, n.v_int, n.v_double, n.v_string, n.seq,
       u.first_usable, u.first_value, u.last_usable, u.last_value
FROM n LEFT JOIN u ON n.node_id = u.node_id AND n.day = u.day
