"""The Spark operators against brute-force Python versions of the same rules,
on the small scale tables and on the table copy with odd rows."""

import os

import pytest

from casebook.plans import queries as q
from tests import brute

ROOTS = ["sf0.01", "odd"]


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module", params=ROOTS)
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, brute.Corpus(root)


def test_tree_sections(spark, case):
    root, bc = case
    want = []
    for t in bc.tr:
        tree = brute.parse(t["content"])
        for s in brute.sections(tree or []):
            want.append((t["uniform_resource_transform_id"], s["ordinal"], s["path"], s["depth"], s["title"],
                         s["parent_ordinal"], s["own_paragraphs"]))
    cols = ["uniform_resource_transform_id", "ordinal", "path", "depth", "title", "parent_ordinal",
            "own_paragraphs"]
    got = rows(q.tree_sections(spark, root), cols)
    assert got == sorted(want, key=repr)


def test_classified_sections(spark, case):
    root, bc = case
    want = sorted(((s["uniform_resource_id"], s["ordinal"], s["depth"], s["title"], s["role"], s["item_id"],
                    s["project_name"]) for s in bc.classified()), key=repr)
    cols = ["uniform_resource_id", "ordinal", "depth", "title", "role", "item_id", "project_name"]
    assert rows(q.classified_sections(spark, root), cols) == want


def test_block_fields(spark, case):
    root, bc = case
    want = []
    for t in bc.tr:
        for s in brute.sections(brute.parse(t["content"]) or []):
            blocks = [n["code_block"] for n in s["body"] if isinstance(n, dict) and "code_block" in n]
            for b, cb in enumerate(blocks, 1):
                for ln, k, v in brute.block_fields(cb.get("code")):
                    want.append((t["uniform_resource_transform_id"], s["ordinal"], b, ln, k, v))
    cols = ["uniform_resource_transform_id", "ordinal", "block_no", "line_no", "key", "value"]
    assert rows(q.block_fields(spark, root), cols) == sorted(want, key=repr)


def test_evidence_records(spark, case):
    root, bc = case
    cols = ["uniform_resource_id", "ordinal", "project_name", "test_case_id", "cycle", "cycle_date",
            "severity", "assignee", "status", "issue_id"]
    want = sorted((tuple(e[c] for c in cols) for e in bc.evidence_records()), key=repr)
    assert rows(q.evidence_records(spark, root), cols) == want


def test_rebuild_evidence_tables(spark, case):
    root, bc = case
    cols = ["uniform_resource_id", "test_case_id", "test_case_title", "requirement_id", "project_name",
            "latest_cycle", "test_case_status", "severity", "latest_assignee", "latest_issue_id"]
    assert rows(q.rebuild_evidence_tables(spark, root), cols) == sorted(bc.case_status(), key=repr)
