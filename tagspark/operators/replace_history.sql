-- Status of each history replacement: OK only where a stored sample has exactly that id and time.
SELECT w.write_id, w.node_id, w.timestamp,
  CASE WHEN EXISTS (SELECT 1 FROM tag_samples s WHERE s.node_id = w.node_id AND s.timestamp = w.timestamp)
       THEN 'OK' ELSE 'Error: BadNoEntryExists' END AS status
FROM value_writes w WHERE w.target = 'history'
