"""More operators against brute-force Python versions of their rules."""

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


def all_sections(bc):
    for t in bc.tr:
        for s in brute.sections(brute.parse(t["content"]) or []):
            yield t, s


def test_annotations_and_code_blocks(spark, case):
    root, bc = case
    ann, blocks = [], []
    for t, s in all_sections(bc):
        tid = t["uniform_resource_transform_id"]
        ann += [(tid, s["ordinal"], p, k, v) for p, k, v in brute.annotations(s["body"])]
        cbs = [n["code_block"] for n in s["body"] if isinstance(n, dict) and "code_block" in n]
        for b, cb in enumerate(cbs, 1):
            rest = [v for k, v in cb.items() if k not in ("code", "type")]
            blocks.append((tid, s["ordinal"], b, cb.get("type"), rest[-1] if rest else None, cb.get("code")))
    assert rows(q.annotations(spark, root), ["uniform_resource_transform_id", "ordinal", "pos", "key", "value"]) \
        == sorted(ann, key=repr)
    assert rows(q.code_blocks(spark, root), ["uniform_resource_transform_id", "ordinal", "block_no", "lang", "info",
                                             "code"]) == sorted(blocks, key=repr)


def _items(lst, level=1, out=None):
    out = [] if out is None else out
    for it in lst:
        paras = [x["paragraph"] for x in it.get("item", []) if "paragraph" in x]
        p = paras[0] if paras else None
        checked, text = None, None
        if p is not None:
            m = re.match(r"^\s*\[([ xX])\]", p)
            checked = None if not m else m.group(1).lower() == "x"
            text = re.sub(r"^\s*\[[ xX]\]", "", p).strip()
        out.append((level, checked, text))
        for x in it.get("item", []):
            if "list" in x:
                _items(x["list"], level + 1, out)
    return out


def test_list_items_and_paragraphs(spark, case):
    root, bc = case
    items, paras = [], []
    for t, s in all_sections(bc):
        tid = t["uniform_resource_transform_id"]
        label, list_no = None, 0
        for n in s["body"]:
            if "paragraph" in n:
                m = re.match(r"^\*\*(.+?)\*\*$", n["paragraph"], re.S)
                if m:
                    label = m.group(1)
            if "list" in n:
                list_no += 1
                for pos, (lvl, chk, txt) in enumerate(_items(n["list"]), 1):
                    items.append((tid, s["ordinal"], list_no, pos, label, lvl, chk, txt))
    cols = ["uniform_resource_transform_id", "ordinal", "list_no", "pos", "label", "level", "checked", "text"]
    assert rows(q.list_items(spark, root), cols) == sorted(items, key=repr)
    for r, t in bc.snapshot():
        for s in brute.sections(brute.parse(t["content"]) or []):
            own = [n["paragraph"] for n in s["body"] if "paragraph" in n]
            paras += [(r["uniform_resource_id"], s["ordinal"], k, p) for k, p in enumerate(own, 1)]
    assert rows(q.section_paragraphs(spark, root), ["uniform_resource_id", "ordinal", "para_no", "text"]) \
        == sorted(paras, key=repr)


def test_case_master_and_membership(spark, case):
    root, bc = case
    master, suites, plans = [], [], []
    by_doc = {}
    for s in bc.classified():
        by_doc.setdefault(s["uniform_resource_id"], []).append(s)
    for doc, secs in by_doc.items():
        for s in secs:
            if s["role"] != "case":
                continue
            body = s["body"]

            def after(label, kind):
                idx = [i for i, n in enumerate(body) if n.get("paragraph") == label]
                if not idx:
                    return None
                for n in body[idx[0] + 1:]:
                    if kind in n:
                        return n[kind]
                return None
            lists = {}
            for lab in ["**Preconditions**", "**Steps**", "**Expected Results**"]:
                lst = after(lab, "list")
                lists[lab] = None if lst is None else [x[2] for x in _items(lst) if x[0] == 1]
            master.append((doc, s["ordinal"], s["item_id"], after("**Description**", "paragraph"),
                           lists["**Preconditions**"], lists["**Steps**"], lists["**Expected Results**"]))
            prior = [x for x in secs if x["role"] == "suite" and x["ordinal"] < s["ordinal"]]
            sb = max(prior, key=lambda x: x["ordinal"]) if prior else None
            suites.append((doc, s["ordinal"], s["item_id"], sb and sb["ordinal"], sb and sb["item_id"],
                           sb and sb["title"]))
            pp = [x for x in secs if x["role"] == "plan" and x["ordinal"] < s["ordinal"]]
            if pp:
                p = max(pp, key=lambda x: x["ordinal"])
                if not any(x["role"] == "suite" and p["ordinal"] < x["ordinal"] < s["ordinal"] for x in secs):
                    plans.append((doc, p["ordinal"], p["item_id"], s["ordinal"], s["item_id"]))
    assert rows(q.case_master(spark, root), ["uniform_resource_id", "ordinal", "test_case_id", "description",
                                             "preconditions", "steps", "expected_results"]) == sorted(master, key=repr)
    assert rows(q.suite_case_membership(spark, root), ["uniform_resource_id", "case_ordinal", "test_case_id",
                                                       "suite_ordinal", "suite_id", "suite_title"]) \
        == sorted(suites, key=repr)
    assert rows(q.plan_case_membership(spark, root), ["uniform_resource_id", "plan_ordinal", "plan_id",
                                                      "case_ordinal", "test_case_id"]) == sorted(plans, key=repr)


def test_embedded_issues(spark, case):
    root, bc = case
    want = set()
    for r, t in bc.snapshot():
        for s in brute.classify_version(r, t, None):
            for n in s["body"]:
                if "code_block" not in n:
                    continue
                f = brute.block_fields(n["code_block"].get("code"))
                if not any(k == "role" and v is not None and v.lower() == "issue" for _, k, v in f):
                    continue
                iid, tc = brute.field(f, "issue-id"), brute.field(f, "test-case-id")
                if iid is None or tc is None:
                    continue
                st = brute.field(f, "status")
                title = brute.field(f, "title")
                if title is not None and len(title) >= 2 and title[0] == '"' and title[-1] == '"':
                    title = title[1:-1]
                want.add((r["uniform_resource_id"], r["uri"], s["project_name"], iid, tc,
                          st.strip().lower() if st is not None else None,
                          brute.strict_mdy(brute.field(f, "created-date")), title))
    cols = ["uniform_resource_id", "uri", "project_name", "issue_id", "test_case_id", "status", "created_date",
            "title"]
    assert rows(q.embedded_issues(spark, root), cols) == sorted(want, key=repr)


def _msg(line):
    try:
        v = json.loads(line)
    except ValueError:
        return None
    return v if isinstance(v, dict) and isinstance(v.get("type"), str) else None


def test_tap(spark, case):
    root, _ = case
    lines = sorted(brute.load(root, "tap_message"), key=lambda r: (r["file"], r["line_no"]))
    recs, last_state, issues = [], None, {}
    for r in lines:
        m = _msg(r["line"])
        if m is None:
            continue
        if m["type"] == "STATE":
            last_state = (r["file"], r["line_no"], json.dumps(m.get("value"), separators=(",", ":"),
                                                                ensure_ascii=False))
        if m["type"] == "RECORD" and m.get("stream") in ("issues", "pull_requests", "commits", "comments",
                                                           "releases"):
            rec = m.get("record")
            recs.append((r["file"], r["line_no"], m["stream"]))
            if m["stream"] == "issues" and isinstance(rec, dict) and type(rec.get("id")) is int:
                body = rec.get("body") or ""
                tc = re.search(r"\*\*Test Case ID : \[(.*?)\]\*\*", body, re.S)
                issues[rec["id"]] = (rec["id"], rec.get("number"), rec.get("title"),
                                     rec["state"].lower() if isinstance(rec.get("state"), str) else None,
                                     rec.get("created_at"), (rec.get("user") or {}).get("login"),
                                     tc.group(1) if tc else None, r["file"], r["line_no"])
    assert rows(q.ingest_tap_messages(spark, root), ["file", "line_no", "stream"]) == sorted(recs, key=repr)
    bm = q.tap_bookmark(spark, root).collect()
    if last_state is None:
        assert bm == []
    else:
        assert (bm[0]["file"], bm[0]["line_no"]) == last_state[:2]
        assert json.loads(bm[0]["bookmark_json"]) == json.loads(last_state[2])
    cols = ["id", "number", "title", "state", "created_at", "login", "test_case_id", "file", "line_no"]
    assert rows(q.tap_issues_upsert(spark, root), cols) == sorted(issues.values(), key=repr)
