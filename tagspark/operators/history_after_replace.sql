-- Stored history after the history replacements: every row at a written (node_id, timestamp) key takes the
-- quality, type and slots of the highest write_id for that key; all other rows and the row count are unchanged.
WITH w AS (
  SELECT * FROM value_writes
  WHERE target = 'history' AND node_id IS NOT NULL AND timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY node_id, timestamp ORDER BY write_id DESC) = 1
)
SELECT s.node_id, s.timestamp,
       CASE WHEN w.write_id IS NULL THEN s.quality ELSE w.quality END AS quality,
       CASE WHEN w.write_id IS NULL THEN s.value_type ELSE w.value_type END AS value_type,
       CASE WHEN w.write_id IS NULL THEN s.v_bool ELSE w.v_bool END AS v_bool,
       CASE WHEN w.write_id IS NULL THEN s.v_int ELSE w.v_int END AS v_int,
       CASE WHEN w.write_id IS NULL THEN s.v_double ELSE w.v_double END AS v_double,
       CASE WHEN w.write_id IS NULL THEN s.v_string ELSE w.v_string END AS v_string,
       s.seq
FROM tag_samples s LEFT JOIN w ON w.node_id = s.node_id AND w.timestamp = s.timestamp
