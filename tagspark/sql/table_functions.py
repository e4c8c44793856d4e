"""SQL table functions for current and historical tag reads.

After `register_tag_functions(spark, "tag_samples")` a SQL user can write

    SELECT * FROM tag_read('ns=2;s=A.Speed, ns=2;s=B.Flow')
    SELECT * FROM tag_read_history('ns=2;s=A.Speed', TIMESTAMP'2025-03-10', TIMESTAMP'2025-03-17',
                                   resample => 3600, aggregation => 'average')

Ids are one comma-separated string, split and trimmed without escaping or
de-duplication; `idx` is the 0-based position of each piece. Values are the
numeric view (booleans 1/0, numbers as double, text and Null missing). With
`resample` <= 0 the history read returns the stored samples in
[start, end); otherwise one row per piece and bucket, with the resampling
rules of `tagspark.operators.resample`. Aggregate names are case-insensitive
and an unknown name is an error only when resampling.

The bodies are plain Spark SQL over the named samples view, so Catalyst
plans them like any query: parameters are inlined as literals, the unused
branches fold away and the id and time filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tagspark.functions.nodeid import WELL_FORMED_PATTERN
from tagspark.model import BAD_NO_DATA, BAD_NODE_ID_UNKNOWN, UNCERTAIN_DATA_SUB_NORMAL

_RESULT = "idx INT, node_id STRING, value DOUBLE, quality BIGINT, timestamp TIMESTAMP"
_NUMERIC = (
    "CASE WHEN {p}value_type = 'Boolean' THEN CAST({p}v_bool AS DOUBLE) "
    "WHEN {p}value_type IN ('Int32', 'Int64', 'UInt16', 'UInt32', 'UInt64') THEN CAST({p}v_int AS DOUBLE) "
    "WHEN {p}value_type IN ('Float', 'Double') THEN {p}v_double END"
)


def _sql_regex(pattern: str) -> str:
    """A regex as a Spark SQL string literal (backslashes escaped)."""
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


_PIECES = f"""
  pieces AS (
    SELECT CAST(pos AS INT) AS idx,
           CASE WHEN c RLIKE {_sql_regex(WELL_FORMED_PATTERN)} THEN c END AS node_id
    FROM (SELECT pos, regexp_replace(regexp_replace(col, {_sql_regex(r"^\s+|\s+$")}, ''), '^ns=0;', '') AS c
          FROM (SELECT posexplode(split(ids, ','))))
  )"""


def tag_read_sql(samples: str) -> str:
    return f"""
CREATE OR REPLACE TEMPORARY FUNCTION tag_read(ids STRING)
RETURNS TABLE ({_RESULT})
RETURN
  WITH {_PIECES},
  latest AS (
    SELECT node_id, max_by(struct(value_type, v_bool, v_int, v_double, quality, timestamp), struct(timestamp, seq)) AS s
    FROM {samples}
    WHERE node_id IN (SELECT node_id FROM pieces WHERE node_id IS NOT NULL)
    GROUP BY node_id
  )
  SELECT p.idx, p.node_id, {_NUMERIC.format(p="l.s.")} AS value,
         CAST(COALESCE(l.s.quality, {BAD_NODE_ID_UNKNOWN}) AS BIGINT) AS quality, l.s.timestamp AS timestamp
  FROM pieces p LEFT JOIN latest l ON p.node_id = l.node_id
"""


_HOW = (
    "(CASE lower(trim(aggregation)) WHEN 'average' THEN 'average' WHEN 'interpolative' THEN 'interpolative' "
    "WHEN 'minimum' THEN 'minimum' WHEN 'min' THEN 'minimum' WHEN 'maximum' THEN 'maximum' WHEN 'max' THEN 'maximum' "
    "WHEN 'count' THEN 'count' WHEN 'total' THEN 'total' WHEN 'sum' THEN 'sum' END)"
)


def tag_read_history_sql(samples: str) -> str:
    usable = "(shiftright(quality, 30) = 0 AND value IS NOT NULL AND NOT isnan(value))"
    interp = "({a}.v + ({b}.v - {a}.v) * CAST({t} - {a}.t AS DOUBLE) / CAST({b}.t - {a}.t AS DOUBLE))"

    def ip(a, b, t):
        return interp.format(a=a, b=b, t=t)

    body = f"""
CREATE OR REPLACE TEMPORARY FUNCTION tag_read_history(
  ids STRING, start_time TIMESTAMP, end_time TIMESTAMP,
  resample DOUBLE DEFAULT 0, aggregation STRING DEFAULT 'average')
RETURNS TABLE ({_RESULT})
RETURN
  WITH {_PIECES},
  ids AS (SELECT DISTINCT node_id FROM pieces WHERE node_id IS NOT NULL),
  raw AS (
    SELECT p.idx, s.node_id, {_NUMERIC.format(p="s.")} AS value, s.quality, s.timestamp
    FROM pieces p JOIN {samples} s ON s.node_id = p.node_id
    WHERE s.timestamp >= start_time AND s.timestamp < end_time
  ),
  versions AS (
    SELECT node_id, unix_micros(timestamp) AS t, quality, {_NUMERIC.format(p="")} AS value
    FROM (SELECT node_id, timestamp,
                 max_by(struct(quality, value_type, v_bool, v_int, v_double), seq) AS w
          FROM (SELECT * FROM {samples} WHERE resample > 0 AND timestamp >= start_time AND timestamp < end_time
                UNION ALL
                SELECT * FROM {samples} WHERE resample > 0 AND {{HOW}} IN ('interpolative', 'total')
                  AND (timestamp < start_time OR timestamp >= end_time))
          WHERE node_id IN (SELECT node_id FROM ids) GROUP BY node_id, timestamp)
    LATERAL VIEW inline(array(w)) x AS quality, value_type, v_bool, v_int, v_double
  ),
  counted AS (
    SELECT v.*, {usable} AS usable, shiftright(quality, 30) = 0 AS good,
           CAST((t - {{LO}}) DIV {{STEP}} AS BIGINT) AS k
    FROM versions v
    WHERE resample > 0 AND t >= {{LO}} AND t < {{HI}}
  ),
  grid AS (
    SELECT i.node_id, k, {{LO}} + k * {{STEP}} AS bs, least({{LO}} + (k + 1) * {{STEP}}, {{HI}}) AS be
    FROM ids i
    LATERAL VIEW explode(sequence(CAST(0 AS BIGINT),
      CASE WHEN resample > 0 THEN CAST(ceil(CAST({{HI}} - {{LO}} AS DOUBLE) / {{STEP}}) AS BIGINT) - 1 ELSE 0 END)) g AS k
    WHERE resample > 0
  ),
  simple AS (
    SELECT node_id, k, count(*) AS n, count_if(usable) AS nu, count_if(good) AS ng,
           avg(CASE WHEN usable THEN value END) AS a, min(CASE WHEN usable THEN value END) AS mn,
           max(CASE WHEN usable THEN value END) AS mx, sum(CASE WHEN usable THEN value END) AS sm
    FROM counted GROUP BY node_id, k
  ),
  simple_out AS (
    SELECT g.node_id, g.bs,
           CASE {{HOW}} WHEN 'count' THEN CAST(COALESCE(s.ng, 0) AS DOUBLE)
                      ELSE CASE WHEN COALESCE(s.nu, 0) > 0 THEN
                        CASE {{HOW}} WHEN 'average' THEN s.a WHEN 'minimum' THEN s.mn WHEN 'maximum' THEN s.mx ELSE s.sm END END END AS value,
           CASE WHEN {{HOW}} = 'count' THEN CASE WHEN COALESCE(s.n, 0) > COALESCE(s.ng, 0) THEN {UNCERTAIN_DATA_SUB_NORMAL} ELSE 0 END
                WHEN COALESCE(s.nu, 0) = 0 THEN {BAD_NO_DATA}
                WHEN s.n > s.nu THEN {UNCERTAIN_DATA_SUB_NORMAL} ELSE 0 END AS quality
    FROM grid g LEFT JOIN simple s ON s.node_id = g.node_id AND s.k = g.k
    WHERE {{HOW}} IN ('average', 'minimum', 'maximum', 'sum', 'count')
  ),
  points AS (
    SELECT node_id, t, value AS v FROM versions
    WHERE resample > 0 AND {{HOW}} IN ('interpolative', 'total') AND {usable}
  ),
  inside AS (
    SELECT p.node_id, p.t, p.v, CAST((p.t - {{LO}}) DIV {{STEP}} AS BIGINT) AS k,
           lead(p.t) OVER (PARTITION BY p.node_id, CAST((p.t - {{LO}}) DIV {{STEP}} AS BIGINT) ORDER BY p.t) AS t2,
           lead(p.v) OVER (PARTITION BY p.node_id, CAST((p.t - {{LO}}) DIV {{STEP}} AS BIGINT) ORDER BY p.t) AS v2
    FROM points p WHERE p.t >= {{LO}} AND p.t < {{HI}}
  ),
  per_bucket AS (
    SELECT node_id, k, min_by(named_struct('t', t, 'v', v), t) AS first, max_by(named_struct('t', t, 'v', v), t) AS last,
           COALESCE(sum(CAST(t2 - t AS DOUBLE) / 1000000 * (v + v2) / 2), 0D) AS area
    FROM inside GROUP BY node_id, k
  ),
  walk AS (
    SELECT g.node_id, g.k, g.bs, g.be, b.first, b.last, b.area, true AS in_grid
    FROM grid g LEFT JOIN per_bucket b ON b.node_id = g.node_id AND b.k = g.k
    WHERE {{HOW}} IN ('interpolative', 'total')
    UNION ALL
    SELECT p.node_id, CAST(-1 AS BIGINT), NULL, NULL, max_by(named_struct('t', p.t, 'v', p.v), p.t),
           max_by(named_struct('t', p.t, 'v', p.v), p.t), NULL, false
    FROM points p WHERE p.t < {{LO}} GROUP BY p.node_id
    UNION ALL
    SELECT p.node_id, CAST(9223372036854775807 AS BIGINT), NULL, NULL, min_by(named_struct('t', p.t, 'v', p.v), p.t),
           min_by(named_struct('t', p.t, 'v', p.v), p.t), NULL, false
    FROM points p WHERE p.t >= {{HI}} GROUP BY p.node_id
  ),
  neighbours AS (
    SELECT *,
      last(last) IGNORE NULLS OVER (PARTITION BY node_id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
      last(first) IGNORE NULLS OVER (PARTITION BY node_id ORDER BY k DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS next
    FROM walk
  ),
  curve_out AS (
    SELECT n.node_id, n.bs,
      CASE WHEN {{HOW}} = 'interpolative' THEN
             CASE WHEN n.first IS NOT NULL AND n.first.t = n.bs THEN n.first.v
                  WHEN n.prev IS NULL THEN NULL
                  WHEN COALESCE(n.first, n.next) IS NULL THEN n.prev.v
                  ELSE {ip("n.prev", "COALESCE(n.first, n.next)", "n.bs")} END
           ELSE
             CASE WHEN n.first IS NOT NULL THEN
                    CASE WHEN n.first.t > n.bs AND n.prev IS NOT NULL
                         THEN ({ip("n.prev", "n.first", "n.bs")} + n.first.v) / 2 * CAST(n.first.t - n.bs AS DOUBLE) / 1000000 ELSE 0D END
                    + n.area
                    + CASE WHEN n.next IS NOT NULL
                           THEN (n.last.v + {ip("n.last", "n.next", "n.be")}) / 2 * CAST(n.be - n.last.t AS DOUBLE) / 1000000
                           ELSE n.last.v * CAST(n.be - n.last.t AS DOUBLE) / 1000000 END
                  WHEN n.prev IS NOT NULL AND n.next IS NOT NULL
                    THEN ({ip("n.prev", "n.next", "n.bs")} + {ip("n.prev", "n.next", "n.be")}) / 2 * CAST(n.be - n.bs AS DOUBLE) / 1000000
                  WHEN n.prev IS NOT NULL THEN n.prev.v * CAST(n.be - n.bs AS DOUBLE) / 1000000 END
      END AS value,
      CASE WHEN {{HOW}} = 'interpolative' THEN
             CASE WHEN n.first IS NOT NULL AND n.first.t = n.bs THEN 0
                  WHEN n.prev IS NULL THEN {BAD_NO_DATA}
                  WHEN COALESCE(n.first, n.next) IS NULL THEN {UNCERTAIN_DATA_SUB_NORMAL} ELSE 0 END
           ELSE
             CASE WHEN n.first IS NOT NULL THEN
                    CASE WHEN (n.first.t > n.bs AND n.prev IS NULL) OR n.next IS NULL THEN {UNCERTAIN_DATA_SUB_NORMAL} ELSE 0 END
                  WHEN n.prev IS NOT NULL AND n.next IS NOT NULL THEN 0
                  WHEN n.prev IS NOT NULL THEN {UNCERTAIN_DATA_SUB_NORMAL}
                  ELSE {BAD_NO_DATA} END
      END AS quality
    FROM neighbours n WHERE n.in_grid
  ),
  resampled AS (
    SELECT node_id, bs, value, quality FROM simple_out
    UNION ALL
    SELECT node_id, bs, value, quality FROM curve_out
  )
  SELECT CAST(raise_error(concat('unknown aggregation: ', aggregation)) AS INT), NULL, NULL, NULL, NULL
  WHERE resample > 0 AND {{HOW}} IS NULL
  UNION ALL
  SELECT idx, node_id, value, CAST(quality AS BIGINT) AS quality, timestamp FROM raw WHERE resample <= 0
  UNION ALL
  SELECT p.idx, r.node_id, r.value, CAST(r.quality AS BIGINT), timestamp_micros(r.bs)
  FROM pieces p JOIN resampled r ON r.node_id = p.node_id WHERE resample > 0
"""
    macros = {
        "{LO}": "unix_micros(start_time)",
        "{HI}": "unix_micros(end_time)",
        "{STEP}": "CAST(round(CASE WHEN resample > 0 THEN resample ELSE 1 END * 1000000) AS BIGINT)",
        "{HOW}": _HOW,
    }
    for key, expr in macros.items():
        body = body.replace(key, expr)
    return body


def register_tag_functions(spark: SparkSession, samples_view: str = "tag_samples") -> None:
    """Register `tag_read` and `tag_read_history` over a samples table or view."""
    spark.sql(tag_read_sql(samples_view))
    spark.sql(tag_read_history_sql(samples_view))


def request_list_sql(requests_view: str = "tag_requests") -> str:
    """Scalar subquery giving the non-NULL requested ids in `pos` order, comma-joined."""
    return (
        "(SELECT array_join(transform(sort_array(collect_list(struct(pos, requested))), x -> x.requested), ',') "
        f"FROM {requests_view} WHERE requested IS NOT NULL)"
    )
