-- Daily average of every historised tag over March 2025, every tag gets all 31 days.
WITH ids AS (SELECT DISTINCT node_id FROM tag_samples),
v AS (
  SELECT node_id, timestamp, quality, CASE WHEN value_type = 'Boolean' THEN CAST(v_bool AS DOUBLE)
       WHEN value_type IN ('Int32', 'Int64', 'UInt16', 'UInt32', 'UInt64') THEN CAST(v_int AS DOUBLE)
       WHEN value_type IN ('Float', 'Double') THEN v_double END AS value
  FROM tag_samples
  WHERE timestamp >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND timestamp < TIMESTAMPTZ '2025-04-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY node_id, timestamp ORDER BY seq DESC) = 1
),
u AS (SELECT *, ((quality >> 30) = 0 AND value IS NOT NULL AND NOT isnan(value)) AS usable,
             (epoch_us(timestamp) - epoch_us(TIMESTAMPTZ '2025-03-01 00:00:00+00')) // 86400000000 AS k FROM v),
agg AS (SELECT node_id, k, count(*) AS n, count(*) FILTER (WHERE usable) AS nu, avg(value) FILTER (WHERE usable) AS a
        FROM u GROUP BY node_id, k),
grid AS (SELECT node_id, unnest(range(0, 31)) AS k FROM ids)
SELECT g.node_id, TIMESTAMPTZ '2025-03-01 00:00:00+00' + to_microseconds(g.k * 86400000000) AS bucket_start,
       CASE WHEN COALESCE(nu, 0) > 0 THEN a END AS value,
       CASE WHEN COALESCE(nu, 0) = 0 THEN 2157641728 WHEN n > nu THEN 1084489728 ELSE 0 END AS quality
FROM grid g LEFT JOIN agg USING (node_id, k)
