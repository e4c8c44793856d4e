"""Address-space and model jobs compared with recursive reference SQL."""

from __future__ import annotations

import pytest

from tagspark.plans import graph_jobs, model_jobs
from tagspark.reference_sql import reference_sql
from tests.compare import assert_same

GRAPH_JOBS = ["reference_subtypes", "browse", "browse_until", "crawl_reachable", "crawl_skip_types"]


@pytest.mark.parametrize("name", GRAPH_JOBS)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_graph_job_matches_reference_sql(spark, small_dir, odd_dir, name, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same(getattr(graph_jobs, name)(spark, folder), folder, reference_sql(name))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_namespace_inventory(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same(model_jobs.model_namespace_inventory(spark, folder), folder, reference_sql("model_namespace_inventory"))
