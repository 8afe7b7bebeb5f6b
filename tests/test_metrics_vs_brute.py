"""Metrics and listings recomputed in Python from the verified hub rows."""

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from casebook.plans import queries as q


def rnd(x):
    return None if x is None else float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) < 0.006, (x, y)
            else:
                assert u == v, (x, y)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def hub(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    status = [r.asDict() for r in q.rebuild_evidence_tables(spark, root).collect()]
    ev = [r.asDict() for r in q.evidence_records(spark, root).collect()]
    cases = [r.asDict() for r in q.case_records(spark, root).collect()]
    return root, status, ev, cases


def test_rates(spark, hub):
    root, status, _, _ = hub
    g = defaultdict(list)
    for r in status:
        g[r["project_name"]].append(r)
    sr, fr = [], []
    for p, rs in g.items():
        n = len(rs)
        passed = sum(r["test_case_status"] == "passed" for r in rs)
        failed = sum(r["test_case_status"] == "failed" for r in rs)
        sr.append((p, passed, failed, n, rnd(100.0 * passed / n), rnd(100.0 * failed / n)))
        ids = {r["test_case_id"] for r in rs}
        bad = {r["test_case_id"] for r in rs if r["test_case_status"] in ("failed", "reopen")}
        f = 100.0 * len(bad) / len(ids) if ids else 0.0
        fr.append((p, len(ids), len(bad), rnd(f), rnd(100.0 - f)))
    close(rows(q.success_rate(spark, root), ["project_name", "passed", "failed", "total", "passed_pct",
                                             "failed_pct"]), sorted(sr, key=repr))
    close(rows(q.failure_pass_rate(spark, root), ["project_name", "cases", "failing", "failure_rate",
                                                  "pass_rate"]), sorted(fr, key=repr))


def test_rollups(spark, hub):
    root, status, _, _ = hub
    a, t = defaultdict(lambda: [0, 0, 0, 0]), defaultdict(lambda: [0, 0, 0, 0])
    un = [0, 0, 0, 0]
    for r in status:
        st = r["test_case_status"]
        vec = [1, st == "passed", st == "failed", st == "closed"]
        if r["latest_assignee"] is not None:
            a[(r["project_name"], r["latest_assignee"])] = [x + y for x, y in zip(a[(r["project_name"],
                                                                                   r["latest_assignee"])], vec)]
        else:
            un = [x + y for x, y in zip(un, vec)]
        t[(r["project_name"], r["requirement_id"])] = [x + y for x, y in zip(t[(r["project_name"],
                                                                               r["requirement_id"])], vec)]
    cols = ["total", "passed", "failed", "closed"]
    assert rows(q.assignee_rollup(spark, root), ["project_name", "assignee"] + cols) == \
        sorted((k + tuple(v) for k, v in a.items()), key=repr)
    assert rows(q.requirement_traceability(spark, root), ["project_name", "requirement_id"] + cols) == \
        sorted((k + tuple(v) for k, v in t.items()), key=repr)
    assert rows(q.unassigned_rollup(spark, root), cols) == [tuple(un)]


def test_decided_and_cycles(spark, hub):
    root, _, ev, _ = hub
    d = [e for e in ev if e["test_case_id"] is not None and e["status"] in ("passed", "failed", "reopen")]
    top = {}
    for e in d:
        k = (e["test_case_id"], e["project_name"])
        top[k] = max(top.get(k, e["cycle"]), e["cycle"], key=lambda c: (c is not None, c or ""))
    dec = [e for e in d if e["cycle"] == top[(e["test_case_id"], e["project_name"])]]
    assert rows(q.decided_case_status(spark, root), ["uniform_resource_id", "ordinal", "status"]) == \
        sorted(((e["uniform_resource_id"], e["ordinal"], e["status"]) for e in dec), key=repr)
    g = defaultdict(lambda: [0, 0, 0])
    for e in dec:
        g[e["project_name"]][0] += 1
        g[e["project_name"]][1] += e["status"] == "passed"
        g[e["project_name"]][2] += e["status"] in ("failed", "reopen")
    want = [(p, n, ps, f, rnd(100.0 * ps / n), rnd(100.0 * f / n)) for p, (n, ps, f) in g.items()]
    close(rows(q.decided_percentage(spark, root), ["project_name", "total", "passed", "failed", "passed_pct",
                                                   "failed_pct"]), sorted(want, key=repr))
    cs = defaultdict(int)
    for e in ev:
        if e["cycle"] is not None:
            cs[(e["cycle"], e["cycle_date"], e["project_name"])] += 1
    assert rows(q.cycle_summary(spark, root), ["cycle", "cycle_date", "project_name", "n_evidence"]) == \
        sorted((k + (v,) for k, v in cs.items()), key=repr)


def test_execution_share_and_listing(spark, hub):
    root, status, _, cases = hub
    tot, typ = defaultdict(int), defaultdict(int)
    for c in cases:
        tot[c["project_name"]] += 1
        t = (c["execution_type"] or "").lower()
        if t in ("automation", "manual"):
            typ[(c["project_name"], t.capitalize())] += 1
    want = [(p, t, n, tot[p], rnd(100.0 * n / tot[p])) for (p, t), n in typ.items()]
    close(rows(q.execution_share(spark, root), ["project_name", "execution_type", "cases", "project_total", "pct"]),
          sorted(want, key=repr))
    order = sorted(status, key=lambda r: (r["test_case_id"].encode(), r["uniform_resource_id"].encode()))
    page = q.paged_case_listing(spark, root, limit=7, offset=5).orderBy("row_no").collect()
    assert [(r["row_no"], r["test_case_id"], r["uniform_resource_id"]) for r in page] == \
        [(i + 6, r["test_case_id"], r["uniform_resource_id"]) for i, r in enumerate(order[5:12])]
    assert {r["total_rows"] for r in page} == {len(status)}
    auto = [c for c in cases if (c["execution_type"] or "").lower() == "automation"]
    want = [(c["uniform_resource_id"], c["ordinal"], s["uniform_resource_id"], c["test_case_id"])
            for c in auto for s in status
            if s["test_case_id"] == c["test_case_id"] and s["project_name"] == c["project_name"]]
    assert rows(q.cases_by_execution(spark, root), ["uniform_resource_id", "case_ordinal",
                                                    "status_uniform_resource_id", "test_case_id"]) == \
        sorted(want, key=repr)


def test_options(spark, hub):
    root, status, _, _ = hub
    names = sorted({r["project_name"] for r in q.project_sections(spark, root).collect()
                    if r["project_name"] is not None and r["project_name"].strip() != ""})
    opts = q.project_options(spark, root).collect()
    assert sorted(r["value"] for r in opts if not r["is_prompt"]) == names
    assert sum(r["is_prompt"] for r in opts) == (1 if len(names) >= 2 else 0)
    assert q.default_project(spark, root, "X").first()["project"] == (names[0] if len(names) == 1 else "X")
    ass = sorted({r["latest_assignee"] for r in status if r["latest_assignee"] is not None}, key=str.encode)
    got = q.assignee_options(spark, root).orderBy("sort_no").collect()
    assert [(r["value"], r["sort_no"]) for r in got] == [("ALL", 0)] + [(a, i + 1) for i, a in enumerate(ass)]


def test_dashboard_and_totals(spark, hub):
    root, status, ev, cases = hub
    issues = [r.asDict() for r in q.embedded_issues(spark, root).collect()]
    suites = [r.asDict() for r in q.suite_records(spark, root).collect()]
    plans = [r.asDict() for r in q.plan_records(spark, root).collect()]
    g = defaultdict(list)
    for r in status:
        g[r["project_name"]].append(r)
    want = []
    for p, rs in g.items():
        st = [r["test_case_status"] for r in rs]
        ids = {r["test_case_id"] for r in rs}
        bad = {r["test_case_id"] for r in rs if r["test_case_status"] in ("failed", "reopen")}
        f = rnd(100.0 * len(bad) / len(ids)) if ids else 0.0
        want.append((p, len(rs), sum(s in ("passed", "pending") for s in st), st.count("failed"),
                     sum(s in ("pending", "") for s in st), sum(r["latest_assignee"] is None for r in rs), f,
                     100.0 - f, sum(i["project_name"] == p and i["status"] == "open" for i in issues),
                     sum(i["project_name"] == p and i["status"] == "closed" for i in issues),
                     sum(s["project_name"] == p for s in suites), sum(x["project_name"] == p for x in plans)))
    cols = ["project_name", "total_cases", "passed_cases", "failed_cases", "todo_cases", "unassigned_cases",
            "failure_rate", "pass_rate", "open_defects", "closed_defects", "suites", "plans"]
    close(rows(q.project_dashboard(spark, root), cols), sorted(want, key=repr))
    n_suites = defaultdict(int)
    for s in suites:
        n_suites[s["uniform_resource_id"]] += 1
    want = [(p["uniform_resource_id"], p["ordinal"], n_suites[p["uniform_resource_id"]]) for p in plans]
    assert rows(q.plan_suite_totals(spark, root), ["uniform_resource_id", "ordinal", "n_suites"]) == \
        sorted(want, key=repr)
    mem = [r.asDict() for r in q.suite_case_membership(spark, root).collect()]
    per_doc = defaultdict(int)
    for c in cases:
        per_doc[c["uniform_resource_id"]] += 1
    want = [(s["uniform_resource_id"], s["ordinal"], per_doc[s["uniform_resource_id"]],
             sum(m["uniform_resource_id"] == s["uniform_resource_id"] and m["suite_ordinal"] == s["ordinal"]
                 for m in mem)) for s in suites]
    assert rows(q.suite_case_totals(spark, root), ["uniform_resource_id", "ordinal", "doc_cases",
                                                   "suite_cases"]) == sorted(want, key=repr)


def test_cases_by_cycle_and_matrix(spark, hub):
    root, status, ev, cases = hub
    want = [(e["uniform_resource_id"], e["ordinal"], c["ordinal"], e["test_case_id"]) for e in ev for c in cases
            if e["test_case_id"] is not None and c["uniform_resource_id"] == e["uniform_resource_id"]
            and c["test_case_id"] == e["test_case_id"]]
    assert rows(q.cases_by_cycle(spark, root), ["uniform_resource_id", "evidence_ordinal", "case_ordinal",
                                                "test_case_id"]) == sorted(want, key=repr)
    latest = {(r["uniform_resource_id"], r["test_case_id"]): r.asDict()
              for r in q.latest_evidence(spark, root).collect()}
    runs = {}
    for r in spark.read.parquet(os.path.join(root, "run_result.parquet")).collect():
        runs[r["uniform_resource_id"]] = r
    want = []
    for c in cases:
        if c["test_case_id"] is None:
            continue
        e = latest.get((c["uniform_resource_id"], c["test_case_id"]))
        cyc = e["cycle"] if e else None
        rs = [r for r in runs.values() if e and r["test_case_fii"] == c["test_case_id"]
              and r["uri"].split("/")[-2] == cyc]
        last = max(rs, key=lambda r: (r["start_time"], r["uniform_resource_id"])) if rs else None
        ls = last["status"].strip().lower() if last else None
        es = e["status"] if e else None
        want.append((c["uniform_resource_id"], c["ordinal"], e is not None, cyc, es, len(rs), ls,
                     None if es is None or ls is None else es == ls))
    cols = ["uniform_resource_id", "ordinal", "has_evidence", "latest_cycle", "evidence_status", "n_runs",
            "last_run_status", "status_agrees"]
    assert rows(q.requirement_evidence_matrix(spark, root), cols) == sorted(want, key=repr)
