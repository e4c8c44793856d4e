-- Per tag and UTC day: statistics of usable values and quality counts of counted samples.
WITH v AS (
  SELECT node_id, timestamp, quality, CASE WHEN value_type = 'Boolean' THEN CAST(v_bool AS DOUBLE)
       WHEN value_type IN ('Int32', 'Int64', 'UInt16', 'UInt32', 'UInt64') THEN CAST(v_int AS DOUBLE)
       WHEN value_type IN ('Float', 'Double') THEN v_double END AS value
  FROM tag_samples
  QUALIFY row_number() OVER (PARTITION BY node_id, timestamp ORDER BY seq DESC) = 1
),
u AS (SELECT *, ((quality >> 30) = 0 AND value IS NOT NULL AND NOT isnan(value)) AS usable,
             CAST(timezone('UTC', timestamp) AS DATE) AS day FROM v)
SELECT node_id, day,
       avg(value) FILTER (WHERE usable) AS avg_value,
       min(value) FILTER (WHERE usable) AS min_value,
       max(value) FILTER (WHERE usable) AS max_value,
       count(*) FILTER (WHERE (quality >> 30) = 0) AS good,
       count(*) FILTER (WHERE (quality >> 30) = 1) AS uncertain,
       count(*) FILTER (WHERE (quality >> 30) >= 2) AS bad,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM u GROUP BY node_id, day
