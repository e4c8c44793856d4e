-- Consecutive distinct sample times of a tag more than 4 hours apart.
WITH t AS (SELECT DISTINCT node_id, timestamp FROM tag_samples),
p AS (SELECT node_id, lag(timestamp) OVER (PARTITION BY node_id ORDER BY timestamp) AS gap_start, timestamp AS gap_end FROM t)
SELECT node_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM p WHERE epoch_us(gap_end) - epoch_us(gap_start) > 14400000000
