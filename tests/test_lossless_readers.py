"""Readers keep everything that well-formed input holds, and odd parts cost only
themselves. All inputs are made up for these tests."""

import datetime
import json
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from casebook.functions.sqlexpr import LABEL_RE
from casebook.functions.tree import _flatten, is_valid_json, sections_of
from casebook.operators.ranking import rank_within
from casebook.operators.records import LINK_RE, plan_body_paragraphs
from casebook.operators.sections import explode_sections, list_items, role_map
from casebook.operators.tracking import merge_issue_batch, split_issue_batch
from casebook.sources.markdown import ingest_markdown_plans
from casebook.sources.tap import parse_messages, tap_bookmark


@pytest.mark.parametrize(("text", "valid"), [
    ("[]", True), ("[1, 2]", True), ('{"a": 1, "a": 2}', True), ("7", True), (' "x" ', True), ("[] junk", False),
    ("[1], [2]", False), ("1, 2", False), ('{"a": 1', False), ("", False), ('{"a": 1}}', False), (None, False)])
def test_exactly_one_json_value(spark, text, valid):
    got = spark.createDataFrame([(text,)], "t string").select(is_valid_json(F.col("t"))).first()[0]
    assert got is valid


def test_tap_lines(spark):
    lines = ['{"type":"STATE","value":{"a":1}}', '{"type":"STATE","value":{"a":2}} trailing', '{"type":"STATE","value":{"a":3}',
             '{"type":5}', '{"type":{"x":1}}', '{"type":true}', '["type"]', '{"type":"RECORD","type":"RECORD"}', "", "log"]
    rows = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], "file string, line_no long, line string")
    messages = parse_messages(rows)
    assert sorted(r.line_no for r in messages.filter("is_message").collect()) == [0, 7]
    assert [r.line_no for r in tap_bookmark(messages).collect()] == [0]


def test_odd_elements_of_a_role_map(spark):
    front = ('{"doc-classify":[7, "x", null, {"select":"section[depth=\\"1\\"]","role":5}, '
             '{"select":"section[depth=\\"2\\"]","role":"case"}]}')
    got = role_map(spark.createDataFrame([("a", front)], "uniform_resource_id string, frontmatter string")).collect()
    assert [(r.role, r.depth) for r in got] == [("case", 2)]


def test_headings_with_unusual_line_characters(spark):
    text = "# one\u2028two\nbody\n## end\u0085\nmore"
    rows = spark.createDataFrame([("a", "u", datetime.datetime(2024, 1, 1), text)],
                                 "uniform_resource_id string, uri string, created_at timestamp, content string")
    got = ingest_markdown_plans(rows).orderBy("ordinal").collect()
    assert [(r.title, r.own_text) for r in got] == [("one\u2028two", "body"), ("end\u0085", "more")]


def test_labels_and_links(spark):
    texts = ["**Steps**", "**Note:** see **B**", '[log](a.txt "title") and [b](<c d.txt>) [e](f)']
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(
        F.regexp_extract("t", LABEL_RE, 1), F.regexp_extract_all("t", F.lit(LINK_RE), F.lit(2)))
    assert [tuple(r) for r in df.collect()] == [("Steps", []), ("", []), ("", ["a.txt", "c d.txt", "f"])]


def test_plan_paragraphs_end_at_the_next_id(spark):
    body = [("lead", None), (None, "k: v"), *[(f"p{i}", None) for i in range(2000)], ("@id next", None), ("after", None)]
    df = spark.createDataFrame([([(p, {"code": c} if c else None) for p, c in body],)],
                               "body array<struct<paragraph: string, code_block: map<string,string>>>")
    assert df.select(plan_body_paragraphs("body")).first()[0] == [f"p{i}" for i in range(2000)]


def test_merging_a_batch_twice_adds_nothing(spark):
    schema = "issue_id string, repo_name string, issue_number long, title string, state string, created_at timestamp, updated_at timestamp"
    row = lambda i, n: (i, "r", n, "t", "open", None, None)
    batch = spark.createDataFrame([row("i2", 1), row("i2", 2), row("i1", 1), row("i3", 3), row("i3", 3)], schema)
    empty = spark.createDataFrame([], schema)
    once = merge_issue_batch(empty, batch, "2026-01-01 00:00:00")
    assert sorted((r.issue_id, r.issue_number) for r in once.collect()) == [("i1", 1), ("i2", 2), ("i3", 3)]
    assert merge_issue_batch(once, batch, "2026-01-01 00:00:00").count() == 3
    _, rejected = split_issue_batch(empty, batch)
    assert [(r.issue_id, r.issue_number, r.rule) for r in rejected.collect()] == [("i2", 1, "pk")]


def _sections(spark, tree):
    df = spark.createDataFrame([("a", json.dumps(tree))], "uniform_resource_id string, cleaned_json string")
    return explode_sections(df)


def test_an_odd_node_costs_only_itself(spark):
    part = lambda title, *body: {"section": {"depth": 1, "title": title, "body": list(body)}}
    tree = ["text", part("one", "text", {"paragraph": "@id A"}, 7, None, {"list": "x"}, {"code_block": 3}), {"section": 5},
            part("two", {"section": {"depth": "deep", "title": 9, "body": "none"}})]
    got = _sections(spark, tree).orderBy("ordinal").collect()
    assert [(r.path, r.depth, r.title, r.parent_ordinal, r.end_ordinal, r.own_paragraphs, r.item_id) for r in got] == [
        ([1], 1, "one", None, 1, 1, "A"), ([3], 1, "two", None, 3, 0, None), ([3, 0], None, "9", 2, 3, 0, None)]


def test_sections_and_lists_of_any_depth(spark):
    section, items = {"paragraph": "end"}, None
    for level in range(12, 0, -1):
        section = {"section": {"depth": level, "title": f"t{level}", "body": [section]}}
        items = [{"item": [{"paragraph": f"[x] i{level}"}, *([{"list": items}] if items else [])]}]
    got = _sections(spark, [section]).orderBy("ordinal").collect()
    assert [(r.depth, r.parent_ordinal) for r in got] == [(n, n - 1 or None) for n in range(1, 13)]
    listed = list_items(_sections(spark, [{"section": {"depth": 1, "title": "t", "body": [{"list": items}]}}]),
                        ["uniform_resource_id"]).orderBy("pos").collect()
    assert [(r.level, r.checked, r.text) for r in listed] == [(n, True, f"i{n}") for n in range(1, 13)]


def test_text_that_is_no_tree_has_no_sections(spark):
    df = spark.createDataFrame([(None,), ("",), ("[",), ("3",), ('[{"section":{"title":"\\ud800"}}]',)], "cleaned_json string")
    assert [r.title for r in explode_sections(df).collect()] == ["?"]


def test_only_standard_json_is_valid(spark):
    deep = "[" * 30_000
    good = ['{"a": [1]}', "1", ' "x" ', "null", deep + "]" * 30_000, '{"a": "' + "x" * 100_000 + '"}']
    bad = ["['a']", "{'a':1}", "[NaN]", "[Infinity]", "", "1,2", '1,"x":2', "1}", "1]", "[01]", "{a:1}", '[1] {"b":2}', deep]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*good, *bad, None])], "i int, t string")
    got = [r.ok for r in df.select("i", is_valid_json(F.col("t")).alias("ok")).orderBy("i").collect()]
    assert got == [True] * len(good) + [False] * (len(bad) + 1)


def test_a_damaged_document_costs_only_itself():
    assert sections_of("[" * 100_000) == sections_of("[NaN]") == []
    nested = '{"section": {"depth": 1, "title": "t", "body": ['
    assert [s["title"] for s in sections_of("[" + nested + '{"list": ' + "[" * 60_000 + "]" * 60_000 + "}]}}]")] == ["t"]
    found = sections_of("[" + nested * 2000 + "]}}" * 2000 + "]")
    assert (len(found), found[0]["end_ordinal"], found[-1]["parent_ordinal"]) == (2000, 2000, 1999)


def test_memory_does_not_grow_with_the_documents_of_a_batch():
    tree = [{"section": {"depth": 1, "title": f"t{i}", "body": [{"paragraph": "p"}] * 200}} for i in range(100)]
    text = json.dumps(tree)

    def peak(documents: int) -> int:
        texts = pa.array([text, None] * documents)
        tracemalloc.start()
        try:
            found = [len(sections) for part in _flatten(iter([texts])) for sections in part]
            most = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        assert found == [100, 0] * documents
        return most
    assert peak(24) < 1.5 * peak(6)


def test_log_lines_are_no_messages(spark):
    """The log lines are made up."""
    lines = ['{"type": "STATE", "value": {"n": 1}}', "{'type': 'STATE', 'value': {'n': 2}}", '{"type": "STATE", "value": NaN}']
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file string, line_no long, line string")
    assert [(r.line_no, r.bookmark_json) for r in tap_bookmark(parse_messages(df)).collect()] == [(0, '{"n":1}')]


def test_link_targets_with_parentheses(spark):
    texts = {"[log](shot(1).png)": ["shot(1).png"], "[a](b(c(d))e 't') [x](<y (z>)": ["b(c(d))e", "y (z"], "[a](b(c)": [],
             "([a](b))": ["b"], "[a]()": [""], "[a](" + "x" * 50_000 + ")": ["x" * 50_000]}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(F.regexp_extract_all("t", F.lit(LINK_RE), F.lit(2))).collect()] == list(texts.values())


def test_rows_without_a_key_keep_their_rank(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), ("a", 5)], "k string, t int")
    got = rank_within(df, ["k"], [F.col("t").asc()], count_name="n").collect()
    assert sorted((r.k or "", r.t, r.rn, r.n) for r in got) == [("", 1, 1, 2), ("", 2, 2, 2), ("a", 5, 1, 1)]


def test_issues_without_a_key_are_rejected(spark):
    schema = "issue_id string, repo_name string, issue_number long, title string, state string, created_at timestamp, updated_at timestamp"
    batch = spark.createDataFrame([("i1", None, 1, "t", "open", None, None), (None, "r", 2, "t", "open", None, None),
                                   ("i3", "r", None, "t", "open", None, None), ("i4", "r", 4, "t", "open", None, None)], schema)
    ok, rejected = split_issue_batch(spark.createDataFrame([], schema), batch)
    assert [r.issue_id for r in ok.collect()] == ["i4"]
    assert sorted(r.rule for r in rejected.collect()) == ["not_null:issue_id", "not_null:issue_number", "not_null:repo_name"]
