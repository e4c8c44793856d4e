-- Numeric view of every stored row: booleans 1/0, numbers as double, others NULL.
SELECT node_id, CASE WHEN value_type = 'Boolean' THEN CAST(v_bool AS DOUBLE)
       WHEN value_type IN ('Int32', 'Int64', 'UInt16', 'UInt32', 'UInt64') THEN CAST(v_int AS DOUBLE)
       WHEN value_type IN ('Float', 'Double') THEN v_double END AS value, quality, timestamp FROM tag_samples
