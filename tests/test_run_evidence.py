"""Missing evidence of automated runs against plain Python, and the plans that hold it."""

import datetime as dt
import os
import re
from collections import Counter

import pytest

from casebook.operators import run_evidence as runev
from casebook.plans import jobs
from casebook.plans import queries as q
from casebook.sources.markdown import markdown_sections
from casebook.sources.tables import read_table
from tests import brute
from tests.test_history_and_listings import case, same


def expected(spark, root):
    levels = {(r["uniform_resource_id"], depth) for r in brute.load(root, "uniform_resource") for role, depth in brute.role_pairs(r["frontmatter"])
              if role == "evidence"}
    runs = {}
    for r in {r["uniform_resource_id"]: r for r in brute.load(root, "run_result")}.values():
        path = r["uri"].split("/")
        if r["test_case_fii"] is not None and len(path) > 2 and path[-2]:
            runs.setdefault(r["test_case_fii"], {}).setdefault(path[-2], []).append((r["start_time"], r["uniform_resource_id"], r))
    known = {(r.uniform_resource_id, r.test_case_id, r.cycle) for r in q.evidence_records(spark, root).collect()}
    first = {}
    cases = q._c(spark, root).classified().filter("role = 'case' AND item_id IS NOT NULL")
    for r in cases.select("uniform_resource_id", "uri", "ordinal", "depth", "item_id").collect():
        if (r.uniform_resource_id, r.depth + 1) in levels:
            key = r.uniform_resource_id, r.item_id
            first[key] = min(first.get(key, (r.ordinal, r.uri)), (r.ordinal, r.uri))
    for (doc, name), (ordinal, uri) in first.items():
        for cycle, found in runs.get(name, {}).items():
            if (doc, name, cycle) not in known:
                last = max(found, key=lambda x: x[:2])[2]
                day = last["start_time"].astimezone(dt.timezone.utc).date()
                yield doc, ordinal, cycle, uri, name, day, last["status"].strip().lower(), last["uri"]


def test_missing_evidence(spark, case):
    root, _ = case
    got = q.record_run_evidence(spark, root)
    assert same(got.drop("markdown"), expected(spark, root))


def evidence_in(spark, plans):
    """(document, id, cycle) of all sections with a cycle, read from the Markdown."""
    rows = markdown_sections(plans).collect()
    found = [(r.uniform_resource_id, re.search(r"(?m)^@id +(\S+)", r.own_text), re.search(r"(?m)^ *cycle: *(\S+)", r.own_text)) for r in rows]
    return Counter((doc, name[1], cycle[1]) for doc, name, cycle in found if name and cycle), len(rows)


def test_plans_with_the_new_sections(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    missing, plans = jobs.write_run_evidence(spark, root, str(tmp_path))
    old = read_table(spark, root, "uniform_resource").join(plans.select("uniform_resource_id"), "uniform_resource_id", "left_semi")
    before, n_before = evidence_in(spark, old)
    after, n_after = evidence_in(spark, plans.join(old.select("uniform_resource_id", "created_at"), "uniform_resource_id"))
    rows = missing.collect()
    assert rows and n_after == n_before + len(rows)
    assert after == before + Counter((r.uniform_resource_id, r.test_case_id, r.cycle) for r in rows)
    texts = {r.uniform_resource_id: r.content for r in old.collect()}
    for r in plans.collect():
        lines = iter(r.content.splitlines(keepends=True))
        assert all(line in lines for line in texts[r.uniform_resource_id].splitlines(keepends=True))
    # With the new sections on record, nothing is missing.
    names = ["uniform_resource_id", "test_case_id", "cycle"]
    new = spark.createDataFrame(list(after - before), ", ".join(f"{n} string" for n in names))
    known = q.evidence_records(spark, root).select(names).union(new)
    cases = q._c(spark, root).classified().join(plans.select("uniform_resource_id"), "uniform_resource_id", "left_semi")
    again = runev.missing_evidence(cases, q.role_map(spark, root), known, q.ingest_run_results(spark, root))
    assert again.count() == 0


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_sections_go_to_the_end_of_their_case(end):
    text = end.join(["# P", "## A", "a", "### Evidence", "x", "## B", "```", "b"])
    heads = [{"line": i, "depth": d} for i, d in ((0, 1), (1, 2), (3, 3), (5, 2))]
    added = [{"ordinal": 2, "markdown": "### Evidence\nnew\n"}, {"ordinal": 4, "markdown": "### Evidence\nlast\n"}]
    want = ["# P", "## A", "a", "### Evidence", "x", "", "### Evidence", "new", "", "## B", "```", "b", "```", "", "### Evidence", "last", ""]
    assert runev.with_sections(text, heads, 6, added) == end.join(want)
    assert runev.with_sections(text + end, heads[:3], -1, []) == text + end
