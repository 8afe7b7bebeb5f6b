"""Table-writing jobs: dependency-ordered rebuild, idempotent re-runs, and the
Markdown reader agreeing with the parser's trees."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from casebook.plans import jobs
from casebook.plans import queries as q


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_rebuild_writes_hub_tables_in_order(spark, root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = jobs.rebuild_hub_tables(spark, root, out)
    got = spark.read.parquet(paths["case_status"])
    want = q.rebuild_evidence_tables(spark, root)
    assert rows(got) == rows(want)
    jobs.rebuild_hub_tables(spark, root, out)
    assert rows(spark.read.parquet(paths["case_status"])) == rows(want)
    assert rows(spark.read.parquet(paths["embedded_issues"])) == rows(q.embedded_issues(spark, root))


def test_run_ingestion_is_idempotent(spark, root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    runs, steps = jobs.ingest_runs(spark, root, out)
    n_runs, n_steps = runs.count(), steps.count()
    raw = spark.read.parquet(os.path.join(root, "run_result.parquet"))
    assert n_runs == raw.select("uniform_resource_id").distinct().count()
    runs2, steps2 = jobs.ingest_runs(spark, root, out)
    assert (runs2.count(), steps2.count()) == (n_runs, n_steps)
    assert rows(runs2) == rows(q.ingest_run_results(spark, root))


def test_issue_batch_merge_is_idempotent(spark, root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = jobs.merge_issue_batch(spark, root, out, "2026-01-01 00:00:00")
    assert rows(first) == rows(q.merge_issue_batch(spark, root))
    second = jobs.merge_issue_batch(spark, root, out, "2026-01-01 00:00:00",
                                    batch=spark.read.parquet(os.path.join(root, "issue_batch.parquet")))
    assert second.count() == first.count()
    quarantine = spark.read.parquet(f"{out}/issue_quarantine")
    assert quarantine.filter(F.col("rule").isNull()).count() == 0


def test_markdown_sections_match_parser_trees(spark, root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    secs, _ = jobs.ingest_markdown(spark, root, out)
    assert "ingest_date" in secs.columns
    trees = q.tree_sections(spark, root).select("uniform_resource_id", "ordinal", "depth", "title")
    md = q.ingest_markdown_plans(spark, root).select("uniform_resource_id", "ordinal", "depth", "title")
    with_tree = md.join(trees.select("uniform_resource_id").distinct(), "uniform_resource_id", "left_semi")
    assert rows(with_tree) == rows(trees)


def test_issue_detail_table_and_defaults(spark, root):
    from casebook.operators import tracking as trk
    from casebook.sources.tables import read_table
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    detail = jobs.write_issue_detail(spark, root, out)
    assert detail.count() == spark.read.parquet(os.path.join(root, "github_issues.parquet")).count()
    as_of = "2026-01-01 00:00:00"
    issues = trk.apply_issue_defaults(read_table(spark, root, "github_issue"), as_of)
    assert issues.filter("created_at IS NULL OR updated_at IS NULL").count() == 0
    metrics = trk.apply_metric_defaults(read_table(spark, root, "custom_metric"), as_of)
    assert metrics.filter("recorded_at IS NULL").count() == 0
    raw = read_table(spark, root, "custom_metric")
    assert metrics.count() == raw.count()
    filled = metrics.filter(F.col("recorded_at") == F.to_timestamp(F.lit(as_of))).count()
    assert filled >= raw.filter("recorded_at IS NULL").count()
