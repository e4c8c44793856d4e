-- Time integral of the interpolated curve over each hourly bucket, in value-seconds.
WITH ids AS (
  SELECT DISTINCT c AS node_id
  FROM (SELECT regexp_replace(regexp_replace(requested, '^\s+|\s+$', '', 'g'), '^ns=0;', '') AS c FROM tag_requests)
  WHERE regexp_full_match(c, '(?s)(i=[0-9]+|ns=[0-9]+;i=[0-9]+|ns=[0-9]+;s=.+)')
),
v AS (
  SELECT node_id, epoch_us(timestamp) AS t, quality, CASE WHEN value_type = 'Boolean' THEN CAST(v_bool AS DOUBLE)
       WHEN value_type IN ('Int32', 'Int64', 'UInt16', 'UInt32', 'UInt64') THEN CAST(v_int AS DOUBLE)
       WHEN value_type IN ('Float', 'Double') THEN v_double END AS value
  FROM tag_samples
  WHERE node_id IN (SELECT node_id FROM ids)
  QUALIFY row_number() OVER (PARTITION BY node_id, timestamp ORDER BY seq DESC) = 1
),
u AS (SELECT node_id, t, value FROM v WHERE (quality >> 30) = 0 AND value IS NOT NULL AND NOT isnan(value)),
seg AS (
  SELECT node_id, t AS t0, value AS v0,
         lead(t) OVER w AS t1, lead(value) OVER w AS v1
  FROM u WINDOW w AS (PARTITION BY node_id ORDER BY t)
),
b AS (SELECT node_id, k, epoch_us(TIMESTAMPTZ '2025-03-03 00:00:00+00') + k * 3600000000 AS bs,
             least(epoch_us(TIMESTAMPTZ '2025-03-03 00:00:00+00') + (k + 1) * 3600000000, epoch_us(TIMESTAMPTZ '2025-03-24 00:00:00+00')) AS be
      FROM (SELECT node_id, unnest(range(0, 504)) AS k FROM ids)),
o AS (
  SELECT b.node_id, b.k, b.bs, b.be,
         greatest(s.t0, b.bs) AS lo, least(COALESCE(s.t1, b.be), b.be) AS hi, s.t0, s.v0, s.t1, s.v1
  FROM b JOIN seg s ON s.node_id = b.node_id AND s.t0 < b.be AND COALESCE(s.t1, b.be) > b.bs
),
a AS (
  SELECT node_id, k,
         sum(CASE WHEN t1 IS NULL THEN v0 * (hi - lo) / 1e6
                  ELSE ((v0 + (v1 - v0) * (lo - t0) / (t1 - t0)) + (v0 + (v1 - v0) * (hi - t0) / (t1 - t0))) / 2 * (hi - lo) / 1e6 END) AS area,
         sum(hi - lo) AS covered, bool_or(t1 IS NULL) AS held
  FROM o GROUP BY node_id, k
)
SELECT b.node_id, TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(b.bs) AS bucket_start,
       a.area AS value,
       CASE WHEN a.k IS NULL THEN 2157641728 WHEN a.held OR a.covered < b.be - b.bs THEN 1084489728 ELSE 0 END AS quality
FROM b LEFT JOIN a USING (node_id, k)
