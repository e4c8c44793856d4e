-- Snapshot rows older than 6 hours at 2025-04-01 or not Good.
SELECT node_id, timestamp, quality,
       (epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(timestamp)) / 1e6 AS age_seconds,
       quality >> 30 AS severity
FROM current_values
WHERE timestamp < TIMESTAMPTZ '2025-03-31 18:00:00+00' OR (quality >> 30) <> 0
