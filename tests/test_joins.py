"""The checked broadcast join: same rows either way, broadcast only under the row limit."""

from __future__ import annotations

from tagspark.operators.joins import fits, join_small


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_both_branches_agree_and_only_the_small_side_is_broadcast(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 2000).selectExpr("CAST(id % 50 AS STRING) AS node_id", "id")
        small = spark.createDataFrame([("1",), ("7",), ("7",), ("missing",)], "node_id string")
        assert fits(small, 4) and not fits(small, 3)
        under = join_small(big, small, "node_id", "left_semi", limit=10)
        over = join_small(big, small, "node_id", "left_semi", limit=2)
        assert "BroadcastHashJoin" in _plan(under)
        assert "BroadcastHashJoin" not in _plan(over)
        assert sorted(r.id for r in under.collect()) == sorted(r.id for r in over.collect())
        assert under.count() == 80
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_few_rows_with_long_texts_do_not_fit(spark):
    long = spark.createDataFrame([("x" * 5000, [1] * 100), (None, None)], "value string, items array<int>")
    assert fits(long, 10)
    assert not fits(long, 10, most_bytes=5000)
