-- Greatest-seq row of each (node_id, timestamp).
SELECT node_id, timestamp, quality, value_type, v_bool, v_int, v_double, v_string, seq
FROM tag_samples
QUALIFY row_number() OVER (PARTITION BY node_id, timestamp ORDER BY seq DESC) = 1
