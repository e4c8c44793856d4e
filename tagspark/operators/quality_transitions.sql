-- Changes of quality severity (quality >> 30: 0 Good, 1 Uncertain, 2 or 3 Bad) along each tag's counted
-- samples (greatest seq per node_id and timestamp) in time order; a tag's first sample is no change.
WITH v AS (
  SELECT node_id, timestamp, quality, least(quality >> 30, 2) AS sev
  FROM tag_samples QUALIFY row_number() OVER (PARTITION BY node_id, timestamp ORDER BY seq DESC) = 1
),
w AS (SELECT *, lag(sev) OVER (PARTITION BY node_id ORDER BY timestamp) AS before FROM v)
SELECT node_id, timestamp, quality,
       CASE before WHEN 0 THEN 'Good' WHEN 1 THEN 'Uncertain' ELSE 'Bad' END AS from_severity,
       CASE sev WHEN 0 THEN 'Good' WHEN 1 THEN 'Uncertain' ELSE 'Bad' END AS to_severity
FROM w WHERE before IS NOT NULL AND before <> sev
