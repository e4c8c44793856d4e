-- Samples that arrived after a sample of the same tag stamped more than an hour later.
WITH d AS (SELECT DISTINCT node_id, seq, timestamp FROM tag_samples),
m AS (SELECT node_id, seq, timestamp,
             max(timestamp) OVER (PARTITION BY node_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_ts
      FROM d)
SELECT node_id, seq, timestamp, max_earlier_ts FROM m
WHERE epoch_us(max_earlier_ts) - epoch_us(timestamp) > 3600000000
