-- Time in each state and starts of every Running tag per UTC day of March 2025.
WITH v AS (
  SELECT node_id, timestamp, arg_max(CASE WHEN quality >> 30 = 0 AND value_type = 'Boolean' THEN v_bool END IS NULL, seq) AS u,
         arg_max(coalesce(v_bool, false), seq) AS b
  FROM tag_samples WHERE node_id LIKE '%.Running' AND epoch_us(timestamp) < 1743465600000000 GROUP BY ALL),
s AS (SELECT node_id, epoch_us(timestamp) AS t, CASE WHEN u THEN NULL WHEN b THEN 1 ELSE 0 END AS k FROM v),
w AS (
  SELECT node_id, t, k,
         coalesce(lead(t) OVER (PARTITION BY node_id ORDER BY t), 1743465600000000) AS e,
         last_value(k IGNORE NULLS) OVER (PARTITION BY node_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
  FROM s),
d AS (SELECT *, unnest(range(t // 86400000000, (e - 1) // 86400000000 + 1)) AS n FROM w),
x AS (SELECT *, (least(e, (n + 1) * 86400000000) - greatest(t, n * 86400000000)) AS us FROM d)
SELECT node_id, DATE '1970-01-01' + CAST(n AS INTEGER) AS day,
       coalesce(sum(us) FILTER (k = 1), 0) / 1e6 AS running_seconds,
       coalesce(sum(us) FILTER (k = 0), 0) / 1e6 AS stopped_seconds,
       coalesce(sum(us) FILTER (k IS NULL), 0) / 1e6 AS unknown_seconds,
       count(*) FILTER (k = 1 AND p = 0 AND n = t // 86400000000) AS starts
FROM x GROUP BY node_id, n
