"""Findings against hand-worked rows and brute-force versions of their rules."""

import os
from collections import Counter, defaultdict
from datetime import datetime
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from casebook.operators import findings as fnd
from casebook.operators.evidence import cycle_order, latest_evidence
from casebook.plans import queries as q
from tests import brute


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_cycles_as_versions(spark):
    text = ["x", "1.a", "1..2", "", None, "1", "1.9", " 1.10 ", "1.010", "2", "99999999999999999999", "100000000000000000000"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(text)], "i int, t string").select("i", cycle_order(F.col("t")).alias("k"))
    assert [r.i for r in df.filter("k IS NOT NULL").orderBy("k", "i").collect()] == [5, 6, 7, 8, 9, 10, 11]


EVIDENCE = ("uniform_resource_id string, test_case_id string, cycle string, ordinal int, status string, uri string, "
            "project_name string, cycle_date date, severity string, assignee string, issue_id string")


def evidence(spark, *given):
    return spark.createDataFrame([(*g, "u", "p", None, None, None, None) for g in given], EVIDENCE)


def test_latest_evidence_in_version_order(spark):
    e = evidence(spark, ("d", "A", "1.9", 1, "failed"), ("d", "A", "1.10", 2, "passed"), ("d", "A", "old", 3, "closed"))
    numbered = e.filter("cycle != 'old'")
    assert [latest_evidence(x, v).first().cycle for x, v in [(numbered, False), (numbered, True), (e, True)]] == ["1.9", "1.10", "1.10"]


def test_regressions(spark):
    e = evidence(
        spark,
        ("d", "A", "1.9", 1, "passed"), ("d", "A", "1.10", 2, "failed"), ("d", "A", "1.11", 3, "reopen"), ("d", "A", "2", 4, "passed"),
        ("d", "B", "1", 5, "passed"), ("d", "B", "2", 6, "failed"), ("d", "B", "2.0", 7, "pending"),
        ("d", "C", "1", 8, "failed"), ("d", "C", "01", 9, "passed"), ("d", "C", "3", 10, "failed"), ("d", "C", "x", 11, "passed"),
        ("e", "C", "2", 1, "failed"), ("d", None, "1", 12, "passed"), ("d", "D", None, 13, "passed"))
    got = fnd.cycle_regressions(e).select("uniform_resource_id", "test_case_id", "cycle", "passed_cycle", "recovered")
    assert rows(got) == [("d", "A", "1.10", "1.9", True), ("d", "B", "2", "1", False), ("d", "C", "3", "01", False)]


def test_flaky_cases(spark, root):
    runs, want = defaultdict(list), []
    for r in {r["uniform_resource_id"]: r for r in brute.load(root, "run_result")}.values():
        if r["status"].strip().lower() in ("passed", "failed"):
            runs[r["test_case_fii"], r["uri"].split("/")[-2]].append(r)
    for key, group in runs.items():
        group.sort(key=lambda r: (r["start_time"], r["uniform_resource_id"]))
        states = [r["status"].strip().lower() for r in group]
        if len(set(states)) < 2:
            continue
        errors = Counter()
        for r in group:
            bad = [s for s in r["steps"] or [] if s["status"].strip().lower() == "failed"]
            if r["status"].strip().lower() == "failed" and bad:
                errors[min(bad, key=lambda s: s["step"])["error_message"]] += 1
        errors.pop(None, None)
        flips = sum(a != b for a, b in zip(states, states[1:]))
        want.append((*key, len(states), states.count("failed"), flips, flips / (len(states) - 1),
                     max(len(list(g)) for s, g in groupby(states) if s == "failed"), states[-1],
                     min(errors, key=lambda e: (-errors[e], e.encode())) if errors else None))
    assert want and rows(q.flaky_cases(spark, root)) == sorted(want, key=repr)


def test_rewritten_evidence(spark):
    day = lambda n: datetime(2024, 1, n)
    versions = spark.createDataFrame([("u", f"v{n}", day(n), None) for n in (1, 2, 3)],
                                     "uri string, uniform_resource_id string, ingested_at timestamp, last_modified_at timestamp")
    given = [("v1", "A", "1", 1, "passed"), ("v2", "A", "1", 1, "closed"), ("v2", "A", "1", 2, "failed"), ("v3", "A", "1", 1, "failed"),
             ("v1", "B", "1", 3, "passed"), ("v3", "B", "1", 3, "passed"),
             ("v1", "C", "1", 4, None), ("v2", "C", "1", 4, None)]
    history = evidence(spark, *given).join(versions.drop("uri"), "uniform_resource_id")
    assert rows(fnd.rewritten_evidence(history, versions)) == [
        ("u", "A", "1", 3, 1, False, "passed", "failed", day(1), day(2)), ("u", "C", "1", 2, 0, True, None, None, day(1), None)]


def test_defects_against_results(spark):
    cases = spark.createDataFrame([("d", c, "p", s) for c, s in [("A", "failed"), ("B", "passed"), ("C", "passed"), ("D", "reopen"), ("E", None)]],
                                  "uniform_resource_id string, test_case_id string, project_name string, test_case_status string")
    plan = spark.createDataFrame([("i1", "B", "open"), ("i1", "B", "open"), ("i2", "C", "closed"), ("i3", "Z", "open")],
                                 "issue_id string, test_case_id string, status string")
    tracker = spark.createDataFrame([("h1", "D", "open"), ("h2", "C", "open"), ("h2", "C", "closed"), ("h3", "Z", "open"), ("h4", None, "open")],
                                    "html_url string, testcase_id string, state string")
    assert rows(fnd.reconcile_defects(cases, plan, tracker)) == [
        ("d", "A", "p", "failed", 0, 0, "unreported"), ("d", "B", "p", "passed", 1, 0, "stale"), (None, "Z", None, None, 1, 1, "unknown_case")]


def test_breaches_of_the_authoring_rules(spark, root):
    corpus = brute.Corpus(root)
    sections = corpus.classified()
    want, owners, by_section = set(), defaultdict(set), defaultdict(set)
    for s in sections:
        at = (s["uniform_resource_id"], s["ordinal"])
        by_section[at].add(s["role"])
        if s["role"] == "case":
            owners[s["item_id"]].add(at)
    for s in sections:
        at = (s["uniform_resource_id"], s["ordinal"])
        fields = brute.block_fields(brute.first_code(s["body"]))
        add = lambda rule, detail: want.add((*at, rule, detail, s["uri"]))
        if len(by_section[at]) > 1:
            add("role_conflict", str(s["depth"]))
        if s["role"] in ("case", "evidence") and s["item_id"] is None:
            add("missing_id", s["role"])
        if s["role"] == "case" and s["item_id"] is not None and len(owners[s["item_id"]]) > 1:
            add("duplicate_id", s["item_id"])
        if s["role"] == "case" and brute.field(fields, "requirementid") is None:
            add("missing_field", "requirement_id")
        if s["role"] == "evidence":
            if s["item_id"] is not None and not any(d == at[0] for d, _ in owners[s["item_id"]]):
                add("unknown_case", s["item_id"])
            if brute.field(fields, "cycle") is None:
                add("missing_field", "cycle")
            if not brute.has(fields, "status"):
                add("missing_field", "status")
            for _, key, value in fields:
                if key == "cycle-date" and value is not None and brute.strict_mdy(value) is None:
                    add("bad_date", value)
    for r in q.evidence_nesting_violations(spark, root).collect():
        want.add((r.uniform_resource_id, r.ordinal, "not_leaf", r.first_child_title, r.uri))
    uris = {r["uniform_resource_id"]: r["uri"] for r in corpus.res}
    for r in q.evidence_links(spark, root).filter("NOT exists").collect():
        want.add((r.uniform_resource_id, r.ordinal, "broken_link", r.path, uris[r.uniform_resource_id]))
    assert want and rows(q.validate_plans(spark, root)) == sorted(want, key=repr)
