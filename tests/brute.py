"""Brute-force, single-process versions of the core rules, written directly
from the rule text with plain Python (json, re). Tests compare the Spark
operators with these on small tables."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq

KNOWN = ["cycle", "cycle-date", "severity", "assignee", "status", "issue-id", "created-date",
         "requirementid", "priority", "tags", "scenario-type", "execution-type", "plan-name",
         "plan-date", "created-by", "suite-name", "suite-date", "test-case-id", "title", "role"]


def load(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def clean(content: str) -> str:
    inner = content[1:-1] if len(content) >= 2 else ""
    return inner.replace("\\x22", '"')


def parse(content: str):
    try:
        v = json.loads(clean(content))
    except ValueError:
        return None
    return v if isinstance(v, list) else [v]


def sections(tree) -> list[dict]:
    out = []

    def walk(nodes, path):
        for i, n in enumerate(nodes or []):
            if isinstance(n, dict) and isinstance(n.get("section"), dict):
                s = n["section"]
                out.append({"path": path + [i], "depth": s.get("depth"), "title": s.get("title"),
                            "body": s.get("body") or []})
                walk(s.get("body") or [], path + [i])

    walk(tree, [])
    out.sort(key=lambda s: s["path"])
    pos = {tuple(s["path"]): k + 1 for k, s in enumerate(out)}
    for k, s in enumerate(out):
        s["ordinal"] = k + 1
        s["parent_ordinal"] = pos.get(tuple(s["path"][:-1])) if len(s["path"]) > 1 else None
        s["own_paragraphs"] = sum(1 for n in s["body"] if isinstance(n, dict) and "paragraph" in n)
    return out


def norm_key(k: str) -> str:
    return re.sub(r"[_ ]", "-", k.strip().lower())


def _split_value(v: str) -> list[str]:
    """Split at white space followed by a known key and a colon."""
    pieces, cur, i = [], "", 0
    while i < len(v):
        if v[i] in " \t":
            j = i
            while j < len(v) and v[j] in " \t":
                j += 1
            rest = v[j:]
            colon = rest.find(":")
            if colon > 0 and norm_key(rest[:colon]) in KNOWN:
                pieces.append(cur)
                cur, i = "", j
                continue
        cur += v[i]
        i += 1
    pieces.append(cur)
    return pieces


def block_fields(code: str | None) -> list[tuple[int, str, str | None]]:
    if code is None:
        return []
    out, lines = [], []
    for line in code.replace("\r", "").split("\n"):
        if ":" not in line:
            lines.append(None)
            continue
        key, rest = line.split(":", 1)
        parts = _split_value(rest)
        lines.append((key, parts[0]))
        for p in parts[1:]:
            k2, v2 = p.split(":", 1)
            lines.append((k2, v2))
    for n, kv in enumerate(lines, 1):
        if kv is None:
            continue
        v = kv[1].strip(" \t")
        out.append((n, norm_key(kv[0]), v if v != "" else None))
    return out


def field(fields, key):
    for _, k, v in fields:
        if k == key:
            return v
    return None


def has(fields, key):
    return any(k == key for _, k, _ in fields)


def strict_mdy(s):
    if s is None or not re.fullmatch(r"\d{2}-\d{2}-\d{4}", s):
        return None
    m, d, y = int(s[:2]), int(s[3:5]), int(s[6:])
    try:
        return date(y, m, d)
    except ValueError:
        return None


def annotations(body):
    out = []
    for i, n in enumerate(body, 1):
        if isinstance(n, dict) and isinstance(n.get("paragraph"), str):
            m = re.match(r"^[ \t\n\r\f\v]*@([A-Za-z0-9_À-￿]+)(?:[ \t\n\r\f\v]+(\S+))?", n["paragraph"])
            if m:
                out.append((i, m.group(1), m.group(2)))
    return out


def item_id(body):
    for _, k, v in annotations(body):
        if k == "id":
            return v
    return None


def first_code(body):
    for n in body:
        if isinstance(n, dict) and isinstance(n.get("code_block"), dict):
            return n["code_block"].get("code")
    return None


def role_pairs(frontmatter):
    if frontmatter is None:
        return []
    try:
        fm = json.loads(frontmatter)
    except ValueError:
        return []
    dc = fm.get("doc-classify") if isinstance(fm, dict) else None
    if not isinstance(dc, list):
        return []
    out = []
    for e in dc:
        if not isinstance(e, dict) or not isinstance(e.get("role"), str):
            continue
        m = re.search(r'depth="(\d+)"', str(e.get("select", "")))
        if m and (e["role"], int(m.group(1))) not in out:
            out.append((e["role"], int(m.group(1))))
    return out


class Corpus:
    def __init__(self, root: str):
        self.res = load(root, "uniform_resource")
        self.tr = load(root, "uniform_resource_transform")
        self.path = {p["uniform_resource_id"]: p for p in load(root, "fs_path_entry")}
        self.tr_by_res = defaultdict(list)
        for t in self.tr:
            self.tr_by_res[t["uniform_resource_id"]].append(t)

    def snapshot(self):
        best = {}
        for r in self.res:
            if r["last_modified_at"] is None or not self.tr_by_res[r["uniform_resource_id"]] \
                    or r["uniform_resource_id"] not in self.path:
                continue
            k = (r["last_modified_at"], r["uniform_resource_id"])
            if r["uri"] not in best or k > best[r["uri"]][0]:
                best[r["uri"]] = (k, r)
        out = []
        for uri, (_, r) in best.items():
            t = min(self.tr_by_res[r["uniform_resource_id"]], key=lambda t: t["uniform_resource_transform_id"])
            out.append((r, t))
        return out

    def classified(self):
        rows = []
        for r, t in self.snapshot():
            tree = parse(t["content"])
            if tree is None:
                continue
            secs = sections(tree)
            roles = role_pairs(r["frontmatter"])
            proj = [(s["depth"], s["ordinal"], s["title"]) for s in secs
                    if any(rl == "project" and d == s["depth"] for rl, d in roles)]
            pname = min(proj)[2].strip(" ") if proj else None
            for s in secs:
                matched = [rl for rl, d in roles if d == s["depth"]] or [None]
                for rl in matched:
                    rows.append(dict(s, uniform_resource_id=r["uniform_resource_id"], uri=r["uri"],
                                     file_basename=self.path[r["uniform_resource_id"]]["file_basename"],
                                     ingested_at=r["created_at"], role=rl, item_id=item_id(s["body"]),
                                     project_name=pname))
        return rows

    def evidence_records(self):
        out = []
        for s in self.classified():
            if s["role"] != "evidence":
                continue
            f = block_fields(first_code(s["body"]))
            st = field(f, "status")
            out.append({
                "uniform_resource_id": s["uniform_resource_id"], "ordinal": s["ordinal"],
                "project_name": s["project_name"], "test_case_id": s["item_id"],
                "cycle": field(f, "cycle"), "cycle_date": strict_mdy(field(f, "cycle-date")),
                "severity": field(f, "severity"), "assignee": field(f, "assignee"),
                "status": (st.strip().lower() if st is not None else "") if has(f, "status") else None,
                "issue_id": field(f, "issue-id")})
        return out

    def case_status(self):
        cases, ev = {}, {}
        for s in self.classified():
            if s["item_id"] is None:
                continue
            key = (s["uniform_resource_id"], s["item_id"])
            f = block_fields(first_code(s["body"]))
            if s["role"] == "case" and (key not in cases or s["ordinal"] < cases[key]["ordinal"]):
                cases[key] = {"ordinal": s["ordinal"], "title": s["title"].strip(" "),
                              "req": field(f, "requirementid"), "project": s["project_name"]}
        for e in self.evidence_records():
            if e["test_case_id"] is None:
                continue
            key = (e["uniform_resource_id"], e["test_case_id"])
            rank = (e["cycle"] is not None, e["cycle"] or "", e["ordinal"])
            if key not in ev or rank > ev[key][0]:
                ev[key] = (rank, e)
        out = []
        for key, c in cases.items():
            e = ev.get(key, (None, {}))[1]
            out.append((key[0], key[1], c["title"], c["req"], c["project"], e.get("cycle"), e.get("status"),
                        e.get("severity"), e.get("assignee"), e.get("issue_id")))
        return out


def classify_version(r, t, path_row):
    tree = parse(t["content"])
    if tree is None:
        return []
    secs = sections(tree)
    roles = role_pairs(r["frontmatter"])
    proj = [(s["depth"], s["ordinal"], s["title"]) for s in secs
            if any(rl == "project" and d == s["depth"] for rl, d in roles)]
    pname = min(proj)[2].strip(" ") if proj else None
    rows = []
    for s in secs:
        for rl in ([rl for rl, d in roles if d == s["depth"]] or [None]):
            rows.append(dict(s, role=rl, item_id=item_id(s["body"]), project_name=pname))
    return rows


def evidence_of(rows):
    out = []
    for s in rows:
        if s["role"] != "evidence":
            continue
        f = block_fields(first_code(s["body"]))
        st = field(f, "status")
        out.append({"ordinal": s["ordinal"], "test_case_id": s["item_id"], "cycle": field(f, "cycle"),
                    "cycle_date": strict_mdy(field(f, "cycle-date")), "severity": field(f, "severity"),
                    "assignee": field(f, "assignee"),
                    "status": (st.strip().lower() if st is not None else "") if has(f, "status") else None,
                    "issue_id": field(f, "issue-id")})
    return out


def history(c: "Corpus"):
    """Every version with a transform and a path row: (resource row, chosen transform)."""
    out = []
    for r in c.res:
        ts = c.tr_by_res[r["uniform_resource_id"]]
        if ts and r["uniform_resource_id"] in c.path:
            out.append((r, min(ts, key=lambda t: t["uniform_resource_transform_id"])))
    return out


FIELDS = ["cycle", "cycle_date", "severity", "assignee", "status", "issue_id"]


def version_states(c: "Corpus"):
    """{(uri, case): [(order_key, version_id, ingested_at, state tuple)]}."""
    states = defaultdict(list)
    for r, t in history(c):
        best = {}
        for e in evidence_of(classify_version(r, t, c.path[r["uniform_resource_id"]])):
            if e["test_case_id"] is None:
                continue
            rank = (e["cycle"] is not None, e["cycle"] or "", e["ordinal"])
            if e["test_case_id"] not in best or rank > best[e["test_case_id"]][0]:
                best[e["test_case_id"]] = (rank, e)
        lm = r["last_modified_at"]
        order = (r["created_at"], lm is not None, lm or r["created_at"], r["uniform_resource_id"])
        for case, (_, e) in best.items():
            states[(r["uri"], case)].append((order, r["uniform_resource_id"], r["created_at"],
                                             tuple(e[k] for k in FIELDS)))
    for v in states.values():
        v.sort()
    return states
