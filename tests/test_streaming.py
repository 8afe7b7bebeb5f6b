"""Incremental forms against their batch forms: any batch split, any arrival
order, replay and restart give the same tables."""

import datetime
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest

from casebook.session import durable
from casebook.sources.tables import read_table
from casebook.sources import tap as tp
from casebook.streaming import case_status as cs
from casebook.plans import queries as q
from casebook.streaming import report_hub as hub
from casebook.streaming import tap as ts
from casebook.streaming.batches import write_batch
from casebook.streaming.versions import complete_versions, version_stream as arriving
from tests import brute


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def split_table(src_root, name, dst_root, parts, seed):
    """Copy table `name` into `parts` Parquet files in a shuffled row order."""
    t = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    idx = list(range(t.num_rows))
    random.Random(seed).shuffle(idx)
    t = t.take(idx)
    d = os.path.join(dst_root, f"{name}.parquet")
    os.makedirs(d, exist_ok=True)
    n = t.num_rows
    for k in range(parts):
        pq.write_table(t.slice(k * n // parts, (k + 1) * n // parts - k * n // parts),
                       os.path.join(d, f"part-{k:03d}.parquet"))
    return d


@pytest.fixture(scope="module")
def staged(data_dir):
    src = os.path.join(data_dir, "sf0.01")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    split_table(src, "uniform_resource", root, 5, seed=7)
    for name in ["uniform_resource_transform", "fs_path_entry"]:
        split_table(src, name, root, 1, seed=1)
    split_table(src, "tap_message", root, 4, seed=3)
    return src, root


def test_stream_equals_batch_in_any_order(spark, staged):
    src, root = staged
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = cs.version_stream(spark, root, max_files_per_trigger=1)
    got = cs.run_incremental_case_status(spark, root, f"{work}/state", f"{work}/ck", source=source)
    want = cs.case_status_batch(spark, src)
    assert rows(got) == rows(want)
    assert len(rows(want)) > 0


def test_replay_and_restart_change_nothing(spark, staged):
    src, root = staged
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = cs.run_incremental_case_status(spark, root, f"{work}/state", f"{work}/ck",
                                           source=cs.version_stream(spark, root, 2))
    before = rows(first)
    again = cs.run_incremental_case_status(spark, root, f"{work}/state", f"{work}/ck",
                                           source=cs.version_stream(spark, root, 2))
    assert rows(again) == before
    # A replayed batch replaces its own folder.
    stored = spark.read.parquet(f"{work}/state/status/batch=0")
    rows_before = rows(stored)
    write_batch(durable(stored), f"{work}/state/status", 0)
    assert rows(spark.read.parquet(f"{work}/state/status/batch=0")) == rows_before


def test_latest_wins_by_cycle_not_arrival(spark, staged):
    src, _ = staged
    want = cs.case_status_batch(spark, src)
    # every winner has the greatest cycle (as text) among its key's candidates
    cands = cs.batch_candidates(spark, src)
    top = {}
    for r in cands.collect():
        k = (r.uri, r.test_case_id)
        rank = (r.latest_cycle is not None, r.latest_cycle or "", r.last_modified_at, r.uniform_resource_id,
                r.ordinal)
        top[k] = max(top.get(k, rank), rank)
    for r in want.collect():
        assert top[(r.uri, r.test_case_id)][1] == (r.latest_cycle or "")


def test_tap_stream_equals_batch(spark, staged):
    src, root = staged
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ts.run_tap_ingest(spark, f"{work}/out", f"{work}/ck", ts.tap_stream(spark, root, 1))
    lines = read_table(spark, src, "tap_message")
    msgs = tp.parse_messages(lines)
    assert rows(ts.read_records(spark, f"{work}/out")) == rows(tp.stream_records(msgs))
    assert rows(ts.read_bookmark(spark, f"{work}/out")) == rows(tp.tap_bookmark(msgs))
    want_issues = tp.upsert_issues(tp.issue_rows(tp.stream_records(msgs)))
    got_issues = ts.read_issues(spark, f"{work}/out")
    assert rows(got_issues, want_issues.columns) == rows(want_issues)
    quarantined = spark.read.parquet(f"{work}/out/quarantine").count()
    assert quarantined == tp.malformed_lines(msgs).count()
    # a restart with the same checkpoint reads nothing new and keeps the tables
    ts.run_tap_ingest(spark, f"{work}/out", f"{work}/ck", ts.tap_stream(spark, root, 1))
    assert rows(ts.read_issues(spark, f"{work}/out"), want_issues.columns) == rows(want_issues)


def test_parser_output_after_its_version(spark, data_dir):
    src = os.path.join(data_dir, "sf0.01")
    root, work = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    names = ["uniform_resource", "fs_path_entry", "uniform_resource_transform"]
    for name in names:
        os.makedirs(os.path.join(root, f"{name}.parquet"))
    for name in names:      # one table a run: versions are complete only in the last
        split_table(src, name, root, 3, seed=5)
        got = cs.run_incremental_case_status(spark, root, f"{work}/state", f"{work}/ck1", source=arriving(spark, root))
        hub.refresh_hub(spark, f"{work}/hub", f"{work}/ck2", arriving(spark, root))
    assert rows(got) == rows(cs.case_status_batch(spark, src))
    stored = hub.read_hub(spark, f"{work}/hub")
    want = q.classified_sections(spark, src)
    assert rows(stored, want.columns) == rows(want)
    for report in (q.success_rate, q.execution_share, q.cycle_summary, q.project_dashboard):
        from_hub = report(spark, src, hub=f"{work}/hub")
        assert rows(from_hub) == rows(report(spark, src))
    plan = q.success_rate(spark, src, hub=f"{work}/hub")._jdf.queryExecution().toString()
    assert "_flatten" not in plan and "from_json" not in plan


def test_versions_are_handed_out_once(spark):
    """The documents are made up for this test."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "uniform_resource_id string, resource string, file_basename string, transform_id string, content string"
    seen = []

    def arrive(*part):
        seen.clear()
        spark.createDataFrame([("v", *part)], schema).write.mode("append").parquet(f"{work}/in")
        (complete_versions(spark.readStream.schema(schema).parquet(f"{work}/in")).writeStream
         .foreachBatch(lambda done, _: seen.extend((r.uniform_resource_transform_id, r.cleaned_json, r.last_modified_at) for r in done.collect()))
         .option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start().awaitTermination())
        return list(seen)

    resource = '{"uri":"u","last_modified_at":1700000000123457,"ingested_at":1,"frontmatter":null}'
    time = datetime.datetime.fromtimestamp(1700000000, datetime.timezone.utc).astimezone().replace(tzinfo=None, microsecond=123457)
    assert arrive(None, None, "t2", "'[2]'") == [] == arrive(None, "f", None, None)
    assert arrive(resource, None, None, None) == [("t2", "[2]", time)]
    assert arrive(None, None, "t2", "'[2]'") == arrive(None, None, "t3", "'[3]'") == arrive(resource, "f", None, None) == []
    assert arrive(None, None, "t1", "'[1]'") == [("t1", "[1]", time)]


def test_history_is_kept_without_parsing_again(spark, data_dir):
    """Versions that arrive in any order end in the history that all versions give, and
    reports on the past read it with unchanged rows."""
    src = os.path.join(data_dir, "sf0.01")
    root, work = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for name, parts, seed in (("uniform_resource", 3, 4), ("uniform_resource_transform", 2, 9), ("fs_path_entry", 1, 2)):
        split_table(src, name, root, parts, seed)
    stored = f"{work}/hub"
    hub.refresh_hub(spark, stored, f"{work}/ck", arriving(spark, root, 1))
    history = hub.read_history(spark, stored)
    want = {}
    for (uri, case), versions in brute.version_states(brute.Corpus(src)).items():
        last = {v[2]: v for v in versions}      # of equal times the last one counts
        times = sorted(last)
        want |= {(uri, case, t): (last[t][1], after, *last[t][3]) for t, after in zip(times, [*times[1:], None], strict=True)}
    naive = lambda t: t and t.replace(tzinfo=None)
    got = {(r[0], r[1], naive(r.valid_from)): (r.uniform_resource_id, naive(r.valid_to), *r[5:]) for r in history.collect()}
    assert got == {(u, c, naive(t)): (v[0], naive(v[1]), *v[2:]) for (u, c, t), v in want.items()} and got
    for report in (q.evidence_as_of, q.cycle_history):
        from_hub = report(spark, src, hub=stored)
        assert rows(from_hub) == rows(report(spark, src))
        plan = from_hub._jdf.queryExecution().toString()
        assert "_flatten" not in plan and "from_json" not in plan
