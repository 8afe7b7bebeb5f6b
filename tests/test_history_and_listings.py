"""Histories, case listings and detail pages against plain Python over the same tables."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from casebook.plans import queries as q
from tests import brute
from tests.test_more_vs_brute import _items


def plain(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return [plain(v) for v in value] if isinstance(value, list) else value


def same(df, want):
    got = sorted((tuple(map(plain, r)) for r in df.collect()), key=repr)
    assert got == sorted((tuple(map(plain, r)) for r in want), key=repr)
    return bool(got)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, brute.Corpus(root)


@pytest.fixture(scope="module")
def ranked(case):
    """(version, its transform, rank within its file) of every version."""
    by_uri = defaultdict(list)
    for r, t in brute.history(case[1]):
        by_uri[r["uri"]].append((r, t))
    out = []
    for versions in by_uri.values():
        versions.sort(key=lambda v: (v[0]["last_modified_at"] or dt.datetime.min.replace(tzinfo=v[0]["created_at"].tzinfo),
                                     v[0]["uniform_resource_id"]), reverse=True)
        out += [(*v, n) for n, v in enumerate(versions, 1)]
    return out


def after(body, label, kind):
    at = next((i for i, n in enumerate(body) if n.get("paragraph") == label), len(body))
    return next((n[kind] for n in body[at + 1:] if kind in n), None)


def top_items(body, label):
    found = after(body, label, "list")
    return None if found is None else [text for level, _, text in _items(found) if level == 1]


def paragraphs_below(body, at):
    return [n["paragraph"] for n in body[at + 1:] if "paragraph" in n]


def first_block(body):
    return next((i for i, n in enumerate(body) if "code_block" in n), None)


def test_histories(spark, case, ranked):
    root, _ = case
    roles, evidence, projects = [], [], defaultdict(list)
    for r, t, rn in ranked:
        sections = brute.classify_version(r, t, None)
        uid, when = r["uniform_resource_id"], r["created_at"]
        roles += [(uid, r["uri"], rn, when, s["ordinal"], s["depth"], s["title"], s["role"], s["item_id"]) for s in sections]
        project = sections[0]["project_name"] if sections else None
        evidence += [(uid, t["uniform_resource_transform_id"], r["uri"], rn, when, e["ordinal"], project, e["test_case_id"],
                      *(e[f] for f in brute.FIELDS)) for e in brute.evidence_of(sections)]
        for name in {s["title"].strip(" ") for s in sections if s["role"] == "project"}:
            projects[r["uri"], name].append(when)
    assert same(q.role_history(spark, root), roles)
    assert same(q.evidence_records_history(spark, root), evidence)
    assert same(q.project_history(spark, root), [(*k, min(v), max(v), len(v)) for k, v in projects.items()])


def test_evidence_of_all_versions_moves_no_documents(spark, case):
    # Documents are parsed where they are read, below the join with the versions (plans print from the top).
    plan = q.evidence_records_history(spark, case[0])._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Join Inner, (uniform_resource_transform_id") < plan.index("ArrowEvalPython")


def test_case_listings(spark, case):
    root, bc = case
    status = bc.case_status()
    listed = [(s[0], s[1], s[2], s[4], s[3], s[6]) for s in status]
    assert same(q.cases_by_requirement(spark, root), listed)
    requirement, state = next((r[4], r[5]) for r in listed if r[4] and r[5])
    assert same(q.cases_by_requirement(spark, root, requirement, state), [r for r in listed if r[4:] == (requirement, state)])
    held = [(s[0], s[1], s[2], s[4], s[8], s[6]) for s in status]
    name = next(r[4] for r in held if r[4])
    assert same(q.cases_by_assignee(spark, root, name), [r for r in held if r[4] == name])

    events, latest = defaultdict(list), {}
    for e in bc.evidence_records():
        if e["test_case_id"] is not None:
            key = e["uniform_resource_id"], e["test_case_id"]
            events[key].append((e["ordinal"], tuple(e[f] for f in brute.FIELDS)))
            latest[key] = max(latest.get(key, ((),)), ((e["cycle"] is not None, e["cycle"] or "", e["ordinal"]), e["project_name"], e["assignee"]),
                              key=lambda x: x[0])
    got = {(r[0], r[1]): (r[2], [tuple(x) for x in r[3]]) for r in q.case_evidence_json(spark, root).collect()}
    assert got == {k: (len(v), [e for _, e in sorted(v, key=lambda x: x[0])]) for k, v in events.items()}
    held = Counter((project, assignee) for _, project, assignee in latest.values() if assignee is not None)
    assert same(q.assignee_productivity(spark, root), [(*k, n) for k, n in held.items()])


def test_details_and_paragraphs(spark, case):
    root, bc = case
    lines = lambda items: None if items is None else "\n".join(f"{i}. {t}" for i, t in enumerate(items, 1) if t is not None)
    details, requirement, suite, plan = [], [], [], []
    for s in bc.classified():
        key, body = (s["uniform_resource_id"], s["ordinal"]), s["body"]
        fields = brute.block_fields(brute.first_code(body))
        at = first_block(body)
        if s["role"] == "case":
            details.append((*key, s["item_id"], brute.field(fields, "execution-type"), after(body, "**Description**", "paragraph"),
                            *(lines(top_items(body, x)) for x in ("**Preconditions**", "**Steps**", "**Expected Results**"))))
        elif s["role"] == "suite" and at is not None:
            suite += [(*key, i, p) for i, p in enumerate(paragraphs_below(body, at), 1)]
        elif s["role"] == "plan":
            if at is not None:
                own = paragraphs_below(body, at)
                end = next((i for i, p in enumerate(own) if p.startswith("@id")), len(own))
                plan += [(*key, i, p) for i, p in enumerate(own[:end], 1)]
            block = next((i for i, n in enumerate(body) if "code_block" in n and any(
                k == "role" and (v or "").lower() == "requirement" for _, k, v in brute.block_fields(n["code_block"].get("code")))), None)
            if block is not None:
                requirement += [(*key, s["item_id"], i, p) for i, p in enumerate(paragraphs_below(body, block), 1)]
    assert same(q.case_details(spark, root), details)
    same(q.suite_paragraphs(spark, root), suite)
    same(q.plan_paragraphs(spark, root), plan)
    same(q.requirement_paragraphs(spark, root), requirement)


def test_issue_fields(spark, case):
    root, _ = case
    want = []
    for r in map(lambda r: r.asDict(), q.load_issue_detail(spark, root).collect()):
        try:
            created = dt.datetime.fromisoformat(r["created_at"].replace("Z", "+00:00")).strftime("%m-%d-%Y")
        except (AttributeError, ValueError):
            created = None
        shown = [("Description", r["testcase_description"]), ("Assignee", r["assignee"]), ("State", r["state"]), ("Created at", created),
                 ("Author Association", r["author_association"]), ("OWNER", r["owner"])]
        key = r["id"], r["project_name"], r["testcase_id"]
        want += [(*key, i, title, text, None) for i, (title, text) in enumerate(shown, 1)]
        if r["attachment_url"]:
            want.append((*key, 7, "Attachment", None, r["attachment_url"]))
    assert same(q.issue_fields(spark, root), want)
