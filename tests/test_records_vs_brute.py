"""Record extractors and reports of current documents against brute force."""

import datetime as dt
import json
import os
import re

import pytest

from casebook.plans import queries as q
from tests import brute


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, brute.Corpus(root)


def own(body, kind):
    return [(i, n[kind]) for i, n in enumerate(body) if kind in n]


def test_group_records(spark, case):
    root, bc = case
    want = {"suite": [], "plan": [], "project": []}
    for s in bc.classified():
        if s["role"] not in want:
            continue
        f = brute.block_fields(brute.first_code(s["body"]))
        if s["role"] == "project":
            want["project"].append((s["uniform_resource_id"], s["ordinal"], s["depth"], s["title"].strip(" "),
                                    s["item_id"], brute.field(f, "tenantid")))
        else:
            k = s["role"]
            want[k].append((s["uniform_resource_id"], s["ordinal"], s["depth"], s["project_name"], s["item_id"],
                            s["title"].strip(" "), brute.field(f, "requirementid"), brute.field(f, "priority"),
                            brute.field(f, "scenario-type"), brute.field(f, f"{k}-name"),
                            brute.strict_mdy(brute.field(f, f"{k}-date")), brute.field(f, "created-by")))
    for k, fn in [("suite", q.suite_records), ("plan", q.plan_records)]:
        cols = ["uniform_resource_id", "ordinal", "depth", "project_name", f"{k}_id", "title", "requirement_id",
                "priority", "scenario_type", f"{k}_name", f"{k}_date", "created_by"]
        assert rows(fn(spark, root), cols) == sorted(want[k], key=repr)
    cols = ["uniform_resource_id", "ordinal", "depth", "project_name", "item_id", "tenant_id"]
    assert rows(q.project_sections(spark, root), cols) == sorted(want["project"], key=repr)


def test_bodies_and_requirements(spark, case):
    root, bc = case
    suites, plans, reqs = [], [], []
    for s in bc.classified():
        body = s["body"]
        codes = [i for i, n in enumerate(body) if "code_block" in n]
        after = [p for i, p in own(body, "paragraph") if codes and i > codes[0]]
        if s["role"] == "suite":
            suites.append((s["uniform_resource_id"], s["ordinal"], s["item_id"],
                           "\n".join(after) if codes and after else None))
        if s["role"] == "plan":
            cut = []
            for p in after:
                if p.startswith("@id"):
                    break
                cut.append(p)
            plans.append((s["uniform_resource_id"], s["ordinal"], s["item_id"], "\n".join(cut) if cut else None))
            for i, n in enumerate(body):
                if "code_block" not in n:
                    continue
                f = brute.block_fields(n["code_block"].get("code"))
                if any(k == "role" and v is not None and v.lower() == "requirement" for _, k, v in f):
                    ps = [p for j, p in own(body, "paragraph") if j > i]
                    reqs.append((s["uniform_resource_id"], s["ordinal"], s["item_id"], s["title"].strip(" "),
                                 brute.field(f, "requirementid"), "\n".join(ps) if ps else None))
                    break
    assert rows(q.suite_bodies(spark, root), ["uniform_resource_id", "ordinal", "suite_id", "body"]) \
        == sorted(suites, key=repr)
    assert rows(q.plan_bodies(spark, root), ["uniform_resource_id", "ordinal", "plan_id", "body"]) \
        == sorted(plans, key=repr)
    assert rows(q.plan_requirements(spark, root), ["uniform_resource_id", "ordinal", "plan_id", "plan_name",
                                                   "requirement_id", "body"]) == sorted(reqs, key=repr)


def test_case_overview_and_count(spark, case):
    root, bc = case
    over, docs = [], {}
    for s in bc.classified():
        d = docs.setdefault(s["uniform_resource_id"], {"uri": s["uri"], "project": s["project_name"],
                                                       "strategy": [], "plan": [], "suite": [], "n": 0})
        if s["role"] in ("strategy", "plan", "suite"):
            d[s["role"]].append((s["ordinal"], s["title"].strip(" ")))
        if s["role"] == "case":
            d["n"] += 1
            over.append((s["uniform_resource_id"], s["ordinal"], s["depth"], s["item_id"], s["title"].strip(" "),
                         brute.first_code(s["body"]), len(own(s["body"], "code_block")), s["own_paragraphs"]))
    cols = ["uniform_resource_id", "ordinal", "depth", "item_id", "title", "code", "n_code_blocks", "n_paragraphs"]
    assert rows(q.case_overview(spark, root), cols) == sorted(over, key=repr)
    for r, _ in bc.snapshot():
        docs.setdefault(r["uniform_resource_id"], {"uri": r["uri"], "project": None, "strategy": [], "plan": [],
                                                   "suite": [], "n": 0})

    def j(xs):
        return " | ".join(t for _, t in sorted(xs)) if xs else None
    want = [(k, d["uri"], d["project"], j(d["strategy"]), j(d["plan"]), j(d["suite"]), d["n"])
            for k, d in docs.items()]
    cols = ["uniform_resource_id", "uri", "project_name", "strategies", "plans", "suites", "n_cases"]
    assert rows(q.case_count(spark, root), cols) == sorted(want, key=repr)


def test_evidence_links(spark, case):
    root, bc = case
    known = {r["uri"] for r in bc.res} | {r["uri"] for r in brute.load(root, "run_result")}
    want = []
    for s in bc.classified():
        if s["role"] != "evidence":
            continue
        texts = []

        def walk(lst):
            for it in lst:
                ps = [x["paragraph"] for x in it.get("item", []) if "paragraph" in x]
                texts.append(re.sub(r"^\s*\[[ xX]\]", "", ps[0]).strip() if ps else None)
                for x in it.get("item", []):
                    if "list" in x:
                        walk(x["list"])
        for _, lst in own(s["body"], "list"):
            walk(lst)
        pos = 0
        for t in texts:
            for label, target in re.findall(r"\[([^\]]*)\]\(([^)\s]*)\)", t or ""):
                pos += 1
                path = re.sub(r"^(\.\./|\./)+", "", target)
                ext = re.match(r"(?i)^https?://", target) is not None
                want.append((s["uniform_resource_id"], s["ordinal"], pos, s["item_id"], label, target, path,
                             None if ext else path in known))
    cols = ["uniform_resource_id", "ordinal", "pos", "test_case_id", "label", "target", "path", "exists"]
    assert rows(q.evidence_links(spark, root), cols) == sorted(want, key=repr)


def test_run_notes(spark, case):
    root, bc = case
    best = {}
    for r in bc.res:
        if not r["uri"].endswith("/run.auto.md"):
            continue
        k = (r["last_modified_at"] is not None, r["last_modified_at"] or 0, r["uniform_resource_id"])
        if r["uri"] not in best or k > best[r["uri"]][0]:
            best[r["uri"]] = (k, r)
    want = []
    for uri, (_, r) in best.items():
        fm = json.loads(r["frontmatter"]) if r["frontmatter"] else {}
        rd = fm.get("run_date")
        run_date = None
        if isinstance(rd, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", rd):
            try:
                run_date = dt.date.fromisoformat(rd)
            except ValueError:
                run_date = None
        env = fm.get("environment")
        lines = r["content"].replace("\r\n", "\n").split("\n")
        status, below = None, False
        for ln in lines:
            if re.match(r"^#{1,6} +Run Summary[ \t]*$", ln):
                below = True
                continue
            if below and ln.startswith("- Status:"):
                status = ln[len("- Status:"):].strip(" ").lower()
                break
        want.append((uri, r["uniform_resource_id"], fm.get("FII"), fm.get("test_case_fii"), uri.split("/")[-2],
                     run_date, env.strip(" ") if isinstance(env, str) else None, status))
    cols = ["uri", "uniform_resource_id", "fii", "test_case_fii", "cycle", "run_date", "environment",
            "summary_status"]
    assert rows(q.run_notes(spark, root), cols) == sorted(want, key=repr)


def test_role_map_remap_and_nesting(spark, case):
    root, bc = case
    want = sorted({(r["uniform_resource_id"], rl, d) for r in bc.res for rl, d in brute.role_pairs(r["frontmatter"])},
                  key=repr)
    assert rows(q.role_map(spark, root), ["uniform_resource_id", "role", "depth"]) == want
    pairs = {1: "plan", 2: "suite", 3: "case", 4: "evidence"}
    remap, nest = [], []
    seen = set()
    for s in bc.classified():
        key = (s["uniform_resource_id"], s["ordinal"])
        if key in seen:
            continue
        seen.add(key)
        remap.append((s["uniform_resource_id"], s["ordinal"], s["depth"], pairs.get(s["depth"]), s["item_id"]))
    assert rows(q.remap_roles(spark, root), ["uniform_resource_id", "ordinal", "depth", "role", "item_id"]) \
        == sorted(remap, key=repr)
    by_doc = {}
    for s in bc.classified():
        by_doc.setdefault(s["uniform_resource_id"], {})[s["ordinal"]] = s
    for s in bc.classified():
        if s["role"] != "evidence":
            continue
        secs = by_doc[s["uniform_resource_id"]]
        desc = sorted(o for o, x in secs.items()
                      if len(x["path"]) > len(s["path"]) and x["path"][:len(s["path"])] == s["path"])
        if desc:
            nest.append((s["uniform_resource_id"], s["ordinal"], s["item_id"], len(desc), secs[desc[0]]["title"]))
    assert rows(q.evidence_nesting_violations(spark, root),
                ["uniform_resource_id", "ordinal", "item_id", "n_children", "first_child_title"]) \
        == sorted(nest, key=repr)


def test_open_issue_age(spark, case):
    root, _ = case
    issues = q.embedded_issues(spark, root).filter("status = 'open' AND created_date IS NOT NULL").collect()
    cases = q.case_records(spark, root).filter("test_case_id IS NOT NULL").collect()
    as_of = dt.date(2026, 1, 1)
    want = []
    for i in issues:
        ms = [c for c in cases if c["test_case_id"] == i["test_case_id"]]
        for c in ms or [None]:
            want.append((i["issue_id"], i["test_case_id"], i["uri"], i["project_name"], i["created_date"],
                         (as_of - i["created_date"]).days, c and c["uri"], c and c["test_case_title"]))
    cols = ["issue_id", "test_case_id", "uri", "project_name", "created_date", "age_days", "case_uri",
            "test_case_title"]
    assert rows(q.open_issue_age(spark, root), cols) == sorted(want, key=repr)
