-- Newest row (timestamp, then seq) per tag over the snapshot and the history.
SELECT node_id, timestamp, quality, value_type, v_bool, v_int, v_double, v_string, seq
FROM (SELECT * FROM current_values UNION ALL SELECT * FROM tag_samples)
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY timestamp DESC, seq DESC) = 1
