-- Latest sample (greatest timestamp, then seq) of every request row; unknown,
-- NULL or malformed ids get type Null and Bad_NodeIdUnknown.
WITH req AS (
  SELECT pos, CASE WHEN regexp_full_match(c, '(?s)(i=[0-9]+|ns=[0-9]+;i=[0-9]+|ns=[0-9]+;s=.+)') THEN c END AS node_id
  FROM (SELECT pos, regexp_replace(regexp_replace(requested, '^\s+|\s+$', '', 'g'), '^ns=0;', '') AS c FROM tag_requests)
),
latest AS (
  SELECT * FROM tag_samples
  WHERE node_id IN (SELECT node_id FROM req)
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY timestamp DESC, seq DESC) = 1
)
SELECT r.pos, r.node_id, COALESCE(l.value_type, 'Null') AS value_type, l.v_bool, l.v_int, l.v_double, l.v_string,
       COALESCE(l.quality, 2150891520) AS quality, l.timestamp
FROM req r LEFT JOIN latest l ON r.node_id = l.node_id
