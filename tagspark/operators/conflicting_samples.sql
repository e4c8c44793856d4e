-- Keys whose stored rows, ignoring seq, are not all identical.
SELECT node_id, timestamp, count(DISTINCT seq) AS versions, max(seq) AS latest_seq
FROM tag_samples
GROUP BY node_id, timestamp
HAVING count(DISTINCT (quality, value_type, v_bool, v_int, v_double, v_string)) > 1
