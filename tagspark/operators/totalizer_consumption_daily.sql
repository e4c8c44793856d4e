-- What every totalizer added per UTC day, across counter restarts.
WITH v AS (
  SELECT node_id, timestamp, arg_max({'q': quality, 'x': coalesce(CAST(v_int AS DOUBLE), v_double)}, seq) AS s
  FROM tag_samples WHERE node_id LIKE '%.Totalizer' GROUP BY ALL),
u AS (
  SELECT node_id, timestamp, s.x AS x, lag(s.x) OVER (PARTITION BY node_id ORDER BY timestamp) AS p
  FROM v WHERE s.q >> 30 = 0 AND isfinite(s.x) AND s.x >= 0)
SELECT node_id, CAST(timestamp AS DATE) AS day,
       coalesce(sum(CASE WHEN x < p THEN x ELSE x - p END), 0.0) AS consumption,
       count(*) FILTER (x < p) AS restarts
FROM u GROUP BY ALL
