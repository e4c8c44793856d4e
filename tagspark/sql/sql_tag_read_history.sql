-- tag_read_history with resample 3600 and AVERAGE over [2025-03-10, 2025-03-17): one row per well-formed piece and hourly bucket.
WITH arg AS (
  SELECT string_split(string_agg(requested, ',' ORDER BY pos), ',') AS parts FROM tag_requests WHERE requested IS NOT NULL
),
idx AS (SELECT unnest(range(len(parts))) AS i, parts FROM arg),
p AS (
  SELECT CAST(i AS INT) AS idx, c AS node_id
  FROM (SELECT i, regexp_replace(regexp_replace(parts[i + 1], '^\s+|\s+$', '', 'g'), '^ns=0;', '') AS c FROM idx)
  WHERE regexp_full_match(c, '(?s)(i=[0-9]+|ns=[0-9]+;i=[0-9]+|ns=[0-9]+;s=.+)')
),
ids AS (SELECT DISTINCT node_id FROM p),
v AS (
  SELECT node_id, timestamp, quality,
         CASE WHEN value_type = 'Boolean' THEN CAST(v_bool AS DOUBLE)
              WHEN value_type IN ('Int32', 'Int64', 'UInt16', 'UInt32', 'UInt64') THEN CAST(v_int AS DOUBLE)
              WHEN value_type IN ('Float', 'Double') THEN v_double END AS value
  FROM tag_samples
  WHERE node_id IN (SELECT node_id FROM ids)
    AND timestamp >= TIMESTAMPTZ '2025-03-10 00:00:00+00' AND timestamp < TIMESTAMPTZ '2025-03-17 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY node_id, timestamp ORDER BY seq DESC) = 1
),
u AS (SELECT *, ((quality >> 30) = 0 AND value IS NOT NULL AND NOT isnan(value)) AS usable,
             (epoch_us(timestamp) - epoch_us(TIMESTAMPTZ '2025-03-10 00:00:00+00')) // 3600000000 AS k FROM v),
agg AS (SELECT node_id, k, count(*) AS n, count(*) FILTER (WHERE usable) AS nu, avg(value) FILTER (WHERE usable) AS a
        FROM u GROUP BY node_id, k),
grid AS (SELECT node_id, unnest(range(0, 168)) AS k FROM ids)
SELECT p.idx, g.node_id,
       CASE WHEN COALESCE(nu, 0) > 0 THEN a END AS value,
       CASE WHEN COALESCE(nu, 0) = 0 THEN 2157641728 WHEN n > nu THEN 1084489728 ELSE 0 END AS quality,
       TIMESTAMPTZ '2025-03-10 00:00:00+00' + to_microseconds(g.k * 3600000000) AS timestamp
FROM p JOIN grid g ON g.node_id = p.node_id LEFT JOIN agg ON agg.node_id = g.node_id AND agg.k = g.k
