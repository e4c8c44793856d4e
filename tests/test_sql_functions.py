"""SQL table functions: reference SQL, agreement with the DataFrame API, and argument rules."""

from __future__ import annotations

import pytest
from tagspark.plans import history_jobs, sql_jobs
from tagspark.reference_sql import reference_sql
from tagspark.sql.table_functions import register_tag_functions
from tests.compare import assert_same
from tests.helpers import samples_df, sample


@pytest.mark.parametrize("name", ["sql_tag_read", "sql_tag_read_history"])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_sql_jobs_match_reference(spark, small_dir, odd_dir, name, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same(getattr(sql_jobs, name)(spark, folder), folder, reference_sql(name))


def test_raw_history_equals_range_read(spark, small_dir):
    sql = sql_jobs.sql_tag_read_history_raw(spark, small_dir)
    raw = history_jobs.read_history_raw(spark, small_dir)
    assert sql.count() == raw.count()


def test_unknown_aggregation_fails_only_when_resampling(spark, small_dir):
    with pytest.raises(Exception, match="unknown aggregation"):
        sql_jobs.sql_tag_read_history(spark, small_dir, aggregation="median").collect()
    assert sql_jobs.sql_tag_read_history(spark, small_dir, aggregation="median", resample=0).count() > 0


def test_pieces_keep_order_repeats_and_bad_ids(spark):
    samples_df(spark, [sample("ns=2;s=a", 0, 1.5, seq=1), sample("ns=2;s=a", 5, True, seq=2)]).createOrReplaceTempView("made_samples")
    register_tag_functions(spark, "made_samples")
    rows = spark.sql("SELECT * FROM tag_read(' ns=2;s=a ,bogus,ns=0;i=85, ns=2;s=a')").orderBy("idx").collect()
    assert [r.idx for r in rows] == [0, 1, 2, 3]
    assert [r.node_id for r in rows] == ["ns=2;s=a", None, "i=85", "ns=2;s=a"]
    assert rows[0].value == 1.0 and rows[3].value == 1.0
    assert rows[1].quality == 2150891520 and rows[1].value is None and rows[1].timestamp is None
