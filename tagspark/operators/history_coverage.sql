-- Span, counts, repeats, corrections and quality mix per tag.
WITH d AS (SELECT DISTINCT node_id, timestamp, seq, quality, value_type FROM tag_samples)
SELECT node_id,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       (SELECT count(*) FROM tag_samples s WHERE s.node_id = d.node_id) AS rows,
       count(DISTINCT timestamp) AS distinct_times,
       (SELECT count(*) FROM tag_samples s WHERE s.node_id = d.node_id) - count(DISTINCT seq) AS repeats,
       count(DISTINCT (timestamp, seq)) - count(DISTINCT timestamp) AS corrections,
       count(DISTINCT seq) FILTER (WHERE (quality >> 30) = 0) AS good,
       count(DISTINCT seq) FILTER (WHERE (quality >> 30) = 1) AS uncertain,
       count(DISTINCT seq) FILTER (WHERE (quality >> 30) >= 2) AS bad,
       count(DISTINCT seq) FILTER (WHERE value_type = 'Null') AS null_values
FROM d GROUP BY node_id
