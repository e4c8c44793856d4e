-- Last known value of six tags of every pump at each whole hour of March 2025.
WITH pumps AS (SELECT DISTINCT source AS equipment FROM address_refs WHERE reftype = 'i=40' AND target = 'ns=1;s=PumpType'),
hours AS (SELECT unnest(range(1740790800000000, 1743465600000001, 3600000000)) AS h),
latest AS (
  SELECT node_id, timestamp, arg_max({'q': quality, 'd': v_double, 'i': v_int, 'b': v_bool, 's': v_string}, seq) AS w
  FROM tag_samples GROUP BY ALL),
good AS (SELECT node_id, epoch_us(timestamp) AS t, w.d AS d, w.i AS i, w.b AS b, w.s AS s FROM latest WHERE w.q >> 30 = 0),
grid AS (SELECT equipment, h FROM pumps, hours)
SELECT g.equipment, make_timestamptz(g.h) AS hour, a.d AS speed, b.d AS discharge_pressure, c.d AS motor_current,
       r.i AS run_hours, o.b AS running, m.s AS mode
FROM grid g
ASOF LEFT JOIN (SELECT * FROM good WHERE node_id LIKE '%.Speed' AND d IS NOT NULL AND NOT isnan(d)) a
  ON a.node_id = g.equipment || '.Speed' AND a.t <= g.h
ASOF LEFT JOIN (SELECT * FROM good WHERE node_id LIKE '%.DischargePressure' AND d IS NOT NULL AND NOT isnan(d)) b
  ON b.node_id = g.equipment || '.DischargePressure' AND b.t <= g.h
ASOF LEFT JOIN (SELECT * FROM good WHERE node_id LIKE '%.MotorCurrent' AND d IS NOT NULL AND NOT isnan(d)) c
  ON c.node_id = g.equipment || '.MotorCurrent' AND c.t <= g.h
ASOF LEFT JOIN (SELECT * FROM good WHERE node_id LIKE '%.RunHours' AND i IS NOT NULL) r
  ON r.node_id = g.equipment || '.RunHours' AND r.t <= g.h
ASOF LEFT JOIN (SELECT * FROM good WHERE node_id LIKE '%.Running' AND b IS NOT NULL) o
  ON o.node_id = g.equipment || '.Running' AND o.t <= g.h
ASOF LEFT JOIN (SELECT * FROM good WHERE node_id LIKE '%.Mode' AND s IS NOT NULL) m
  ON m.node_id = g.equipment || '.Mode' AND m.t <= g.h
