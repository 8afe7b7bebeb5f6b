"""Remaining rules against brute force: section counting, glued-key repair,
quantile tolerance, issue-batch merge and the incremental case status."""

import json
import math
import os
import re

import pytest

from casebook.plans import queries as q
from casebook.streaming import case_status as cs
from tests import brute


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, brute.Corpus(root)


def test_clean_content_counts_sections(spark, case):
    root, bc = case

    def count(v):
        if isinstance(v, dict):
            return ("section" in v) + sum(count(x) for x in v.values())
        if isinstance(v, list):
            return sum(count(x) for x in v)
        return 0
    want = []
    for t in bc.tr:
        s = brute.clean(t["content"])
        try:
            v = json.loads(s)
            want.append((t["uniform_resource_transform_id"], s, True, count(v)))
        except ValueError:
            want.append((t["uniform_resource_transform_id"], s, False, None))
    assert rows(q.clean_content(spark, root), ["uniform_resource_transform_id", "cleaned_json", "is_valid",
                                               "n_sections"]) == sorted(want, key=repr)


GLUED = ["Tags", "Scenario Type", "Priority", "requirementID", "cycle-date", "cycle", "severity", "assignee",
         "status", "issue_id", "plan-name", "plan-date", "created-by", "suite-name", "suite-date"]


def test_delimit_glued_keys(spark, case):
    root, bc = case
    alt = "|".join(sorted(("[-_ ]".join(re.split(r"[-_ ]", k)) for k in GLUED), key=len, reverse=True))
    pat = re.compile(r"(?<=\S)[ \t]+(?=(?:" + alt + "):)", re.I)
    want = []
    for r, t in bc.snapshot():
        for s in brute.sections(brute.parse(t["content"]) or []):
            cbs = [n["code_block"] for n in s["body"] if "code_block" in n]
            for b, cb in enumerate(cbs, 1):
                code = cb.get("code")
                fixed = pat.sub("\n", code)
                if fixed != code:
                    assert pat.sub("\n", fixed) == fixed
                    want.append((t["uniform_resource_transform_id"], s["ordinal"], b, code, fixed))
    assert rows(q.delimit_glued_keys(spark, root), ["uniform_resource_transform_id", "ordinal", "block_no",
                                                    "code", "repaired_code"]) == sorted(want, key=repr)


def test_duration_quantiles_within_tolerance(spark, case):
    root, _ = case
    runs = {}
    for r in brute.load(root, "run_result"):
        if r["end_time"] is not None:
            runs[r["uniform_resource_id"]] = r
    by = {}
    for r in runs.values():
        by.setdefault(r["test_case_fii"], []).append((r["end_time"] - r["start_time"]).total_seconds())
    got = {r["test_case_fii"]: r for r in q.run_duration_quantiles(spark, root).collect()}
    assert set(got) == set(by)
    for k, ds in by.items():
        ds.sort()
        n = len(ds)
        g = got[k]
        assert g["n_runs"] == n and abs(g["max_s"] - ds[-1]) < 1e-9
        for qv, val in [(0.5, g["p50_s"]), (0.95, g["p95_s"])]:
            exact = math.ceil(qv * n)
            ranks = [i + 1 for i, d in enumerate(ds) if abs(d - val) < 1e-9]
            assert ranks and min(abs(rk - exact) for rk in ranks) <= max(0.01 * n, 1)


def test_issue_batch_merge_rules(spark, case):
    root, _ = case
    target = brute.load(root, "github_issue")
    batch = brute.load(root, "issue_batch")
    ids = {r["issue_id"] for r in target}
    pairs = {(r["repo_name"], r["issue_number"]) for r in target}
    ok = [r for r in batch if r["issue_id"] not in ids and (r["repo_name"], r["issue_number"]) not in pairs
          and r["title"] is not None and r["state"] in ("open", "closed")]
    merged = q.merge_issue_batch(spark, root).collect()
    added = [r for r in merged if r["issue_id"] not in ids]
    assert len(merged) == len(target) + len(added)
    assert len({r["issue_id"] for r in added}) == len(added)
    assert len({(r["repo_name"], r["issue_number"]) for r in added}) == len(added)
    ok_ids = {r["issue_id"] for r in ok}
    assert {r["issue_id"] for r in added} <= ok_ids
    # every eligible key is represented: each eligible (repo, number) appears once
    assert {(r["repo_name"], r["issue_number"]) for r in added} == {(r["repo_name"], r["issue_number"])
                                                                       for r in ok}
    assert all(r["created_at"] is not None and r["updated_at"] is not None for r in added)


def test_incremental_status_against_brute(spark, case):
    root, bc = case
    best = {}
    for r, t in brute.history(bc):
        if r["last_modified_at"] is None:
            continue
        secs = brute.classify_version(r, t, None)
        titles = {}
        for s in sorted(secs, key=lambda s: s["ordinal"]):
            if s["role"] == "case" and s["item_id"] is not None and s["item_id"] not in titles:
                titles[s["item_id"]] = s["title"].strip(" ")
        pname = secs[0]["project_name"] if secs else None
        for e in brute.evidence_of(secs):
            if e["test_case_id"] is None:
                continue
            rank = (e["cycle"] is not None, e["cycle"] or "", r["last_modified_at"], r["uniform_resource_id"],
                    e["ordinal"])
            k = (r["uri"], e["test_case_id"])
            if k not in best or rank > best[k][0]:
                best[k] = (rank, (r["uri"], e["test_case_id"], r["uniform_resource_id"],
                                  titles.get(e["test_case_id"]), pname, e["cycle"], e["status"],
                                  e["severity"], e["assignee"]))
    want = sorted((v for _, v in best.values()), key=repr)
    assert rows(cs.case_status_batch(spark, root), cs.COLUMNS) == want
