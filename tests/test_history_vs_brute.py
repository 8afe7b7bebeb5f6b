"""History operators (version ranks, changes, as-of) against brute force."""

import datetime as dt
import os

import pytest

from casebook.plans import queries as q
from tests import brute


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, brute.Corpus(root)


def test_version_history(spark, case):
    root, bc = case
    by_uri = {}
    for r, t in brute.history(bc):
        by_uri.setdefault(r["uri"], []).append((r, t))
    want = []
    for uri, vs in by_uri.items():
        vs.sort(key=lambda x: (x[0]["last_modified_at"] is not None, x[0]["last_modified_at"] or 0,
                               x[0]["uniform_resource_id"]) if x[0]["last_modified_at"] else
                (False, 0, x[0]["uniform_resource_id"]), reverse=True)
        for k, (r, t) in enumerate(vs, 1):
            want.append((uri, r["uniform_resource_id"], t["uniform_resource_transform_id"], k, len(vs)))
    cols = ["uri", "uniform_resource_id", "uniform_resource_transform_id", "rn", "n_versions"]
    assert rows(q.version_history(spark, root), cols) == sorted(want, key=repr)


def test_evidence_changes(spark, case):
    root, bc = case
    states = brute.version_states(bc)
    latest = max(r["created_at"] for r, _ in brute.history(bc))
    want = []
    for (uri, case_id), vs in states.items():
        idx = [i for i, v in enumerate(vs) if v[2] == latest]
        if not idx:
            continue
        i = idx[-1]
        cur = vs[i]
        prev = vs[i - 1] if i > 0 else None
        if prev is not None and prev[3] == cur[3]:
            continue
        want.append((uri, case_id, cur[1], "new" if prev is None else "changed", cur[3][0], cur[3][4],
                     cur[3][2], prev[3][0] if prev else None, prev[3][4] if prev else None,
                     prev[3][2] if prev else None))
    cols = ["uri", "test_case_id", "uniform_resource_id", "change", "cycle", "status", "severity",
            "prev_cycle", "prev_status", "prev_severity"]
    assert rows(q.evidence_changes(spark, root), cols) == sorted(want, key=repr)


def _naive(v):
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v


def test_evidence_as_of(spark, case):
    root, bc = case
    states = brute.version_states(bc)
    times = sorted({r["created_at"] for r, _ in brute.history(bc)})
    want = []
    for (uri, case_id), vs in states.items():
        for t in times:
            held = [v for v in vs if v[2] <= t]
            if held:
                v = held[-1]
                want.append(tuple(_naive(x) for x in (t, uri, case_id, v[1], v[2]) + v[3][:5]))
    cols = ["as_of", "uri", "test_case_id", "uniform_resource_id", "ingested_at", "cycle", "cycle_date",
            "severity", "assignee", "status"]
    assert rows(q.evidence_as_of(spark, root), cols) == sorted(want, key=repr)


def test_evidence_history_titles(spark, case):
    root, bc = case
    want = []
    for r, t in brute.history(bc):
        secs = brute.classify_version(r, t, None)
        titles = {}
        for s in sorted(secs, key=lambda s: s["ordinal"]):
            if s["role"] == "case" and s["item_id"] is not None and s["item_id"] not in titles:
                titles[s["item_id"]] = s["title"].strip(" ")
        for e in brute.evidence_of(secs):
            want.append((r["uniform_resource_id"], e["ordinal"], e["test_case_id"],
                         titles.get(e["test_case_id"]) if e["test_case_id"] is not None else None,
                         e["cycle"], e["status"]))
    cols = ["uniform_resource_id", "ordinal", "test_case_id", "test_case_title", "cycle", "status"]
    assert rows(q.evidence_history(spark, root), cols) == sorted(want, key=repr)
