"""Listings, counts and history reports on a few rows made up for the tests, and
their parameters on tables."""

import datetime
import os
from collections import Counter

import pytest

from casebook.operators import issues as iss
from casebook.operators import metrics as met
from casebook.plans import queries as q
from tests import brute


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def status(spark):
    given = [("A", "passed", "ann"), ("B", "failed", "ann"), ("C", "reopen", None), ("D", "pending", "bo"), ("E", "", "bo"), ("F", None, None)]
    return spark.createDataFrame([("d", c, "t", "p", s, "1", a) for c, s, a in given], (
        "uniform_resource_id string, test_case_id string, test_case_title string, project_name string, "
        "test_case_status string, latest_cycle string, latest_assignee string"))


@pytest.mark.parametrize(("group", "cases"), [
    ("all", "ABCDEF"), ("passed", "A"), ("failed", "B"), ("defects", "BC"), ("todo", "DE"), ("reopened", "C")])
def test_status_groups(status, group, cases):
    assert sorted(r.test_case_id for r in met.cases_by_status(status, group, "p").collect()) == list(cases)
    assert met.cases_by_status(status, group, "other").count() == 0


def test_defect_reports(spark):
    day = datetime.date(2024, 5, 1)
    issues = spark.createDataFrame(
        [("d", "u", "Pay Core", "i1", "A", "open", day, "t"), ("d", "u", "Pay Core", "i2", "A", "open", None, "t"),
         ("d", "u", "Pay Core", "i3", "B", "closed", day, "t"), ("d", "u", "Search", "i4", "C", "open", day, "t")],
        "uniform_resource_id string, uri string, project_name string, issue_id string, test_case_id string, status string, "
        "created_date date, title string")
    assert rows(iss.open_issues_by_date(issues)) == [(day, "Pay Core", 1), (day, "Search", 1)]
    assert rows(iss.defect_counts(issues)) == [("Pay Core", 2, 1), ("Search", 1, 0)]
    assert sorted(r.issue_id for r in iss.defect_listing(issues, "Pay Core", "open").collect()) == ["i1", "i2"]
    assert sorted(r.issue_id for r in iss.defect_listing(issues, None, "closed").collect()) == ["i3"]


def test_cycle_history_counts_each_state_once(spark):
    day = lambda n: datetime.date(2024, 5, n)
    given = [("A", "1", day(1), "passed"), ("A", "1", day(1), "passed"), ("A", "1", day(1), "failed"), ("B", "1", day(1), "closed"),
             ("A", "2", day(9), "reopen"), ("A", "3", day(10), "passed"), ("A", "3", None, "passed")]
    history = spark.createDataFrame([("p", *g) for g in given],
                                    "project_name string, test_case_id string, cycle string, cycle_date date, status string")
    assert rows(met.cycle_history(history, "2024-05-01", "2024-05-09", "p")) == [
        ("p", "1", day(1), 3, 1, 1, 0, 1, 0), ("p", "2", day(9), 1, 0, 0, 1, 0, 0)]


def test_section_history_and_project_filter(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    corpus = brute.Corpus(root)
    want = Counter()
    for r in corpus.res:
        parts = corpus.tr_by_res[r["uniform_resource_id"]]
        if parts and r["uniform_resource_id"] in corpus.path:
            first = min(parts, key=lambda t: t["uniform_resource_transform_id"])
            for s in brute.sections(brute.parse(first["content"]) or []):
                want[r["uniform_resource_id"], r["uri"], s["ordinal"], s["depth"], s["title"]] += 1
    got = q.section_history(spark, root).select("uniform_resource_id", "uri", "ordinal", "depth", "title")
    assert rows(got) == sorted(want.elements(), key=repr)
    rates = q.success_rate(spark, root).collect()
    project = next(r.project_name for r in rates if r.project_name)
    assert q.success_rate(spark, root, project=project).collect() == [r for r in rates if r.project_name == project]
