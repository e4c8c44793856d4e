-- Hourly sum of requested tags over [2025-03-03, 2025-03-24), one row per id and bucket.
WITH ids AS (
  SELECT DISTINCT c AS node_id
  FROM (SELECT regexp_replace(regexp_replace(requested, '^\s+|\s+$', '', 'g'), '^ns=0;', '') AS c FROM tag_requests)
  WHERE regexp_full_match(c, '(?s)(i=[0-9]+|ns=[0-9]+;i=[0-9]+|ns=[0-9]+;s=.+)')
),
v AS (
  SELECT node_id, timestamp, quality, CASE WHEN value_type = 'Boolean' THEN CAST(v_bool AS DOUBLE)
       WHEN value_type IN ('Int32', 'Int64', 'UInt16', 'UInt32', 'UInt64') THEN CAST(v_int AS DOUBLE)
       WHEN value_type IN ('Float', 'Double') THEN v_double END AS value
  FROM tag_samples
  WHERE node_id IN (SELECT node_id FROM ids)
    AND timestamp >= TIMESTAMPTZ '2025-03-03 00:00:00+00' AND timestamp < TIMESTAMPTZ '2025-03-24 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY node_id, timestamp ORDER BY seq DESC) = 1
),
u AS (SELECT *, ((quality >> 30) = 0 AND value IS NOT NULL AND NOT isnan(value)) AS usable,
             (epoch_us(timestamp) - epoch_us(TIMESTAMPTZ '2025-03-03 00:00:00+00')) // 3600000000 AS k FROM v),
agg AS (
  SELECT node_id, k, count(*) AS n, count(*) FILTER (WHERE usable) AS nu, count(*) FILTER (WHERE (quality >> 30) = 0) AS ng,
         avg(value) FILTER (WHERE usable) AS a, min(value) FILTER (WHERE usable) AS mn,
         max(value) FILTER (WHERE usable) AS mx, sum(value) FILTER (WHERE usable) AS sm
  FROM u GROUP BY node_id, k
),
grid AS (SELECT node_id, unnest(range(0, 504)) AS k FROM ids)
SELECT g.node_id, TIMESTAMPTZ '2025-03-03 00:00:00+00' + to_microseconds(g.k * 3600000000) AS bucket_start,
       CASE WHEN COALESCE(nu, 0) > 0 THEN sm END AS value,
       CASE WHEN COALESCE(nu, 0) = 0 THEN 2157641728 WHEN n > nu THEN 1084489728 ELSE 0 END AS quality
FROM grid g LEFT JOIN agg USING (node_id, k)
