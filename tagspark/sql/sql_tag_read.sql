-- tag_read over the comma-joined non-NULL requests: one row per piece with its latest numeric value.
WITH arg AS (
  SELECT string_split(string_agg(requested, ',' ORDER BY pos), ',') AS parts FROM tag_requests WHERE requested IS NOT NULL
),
idx AS (SELECT unnest(range(len(parts))) AS i, parts FROM arg),
p AS (
  SELECT CAST(i AS INT) AS idx,
         CASE WHEN regexp_full_match(c, '(?s)(i=[0-9]+|ns=[0-9]+;i=[0-9]+|ns=[0-9]+;s=.+)') THEN c END AS node_id
  FROM (SELECT i, regexp_replace(regexp_replace(parts[i + 1], '^\s+|\s+$', '', 'g'), '^ns=0;', '') AS c FROM idx)
),
latest AS (
  SELECT * FROM tag_samples WHERE node_id IN (SELECT node_id FROM p)
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY timestamp DESC, seq DESC) = 1
)
SELECT p.idx, p.node_id,
       CASE WHEN l.value_type = 'Boolean' THEN CAST(l.v_bool AS DOUBLE)
            WHEN l.value_type IN ('Int32', 'Int64', 'UInt16', 'UInt32', 'UInt64') THEN CAST(l.v_int AS DOUBLE)
            WHEN l.value_type IN ('Float', 'Double') THEN l.v_double END AS value,
       COALESCE(l.quality, 2150891520) AS quality, l.timestamp
FROM p LEFT JOIN latest l ON l.node_id = p.node_id
