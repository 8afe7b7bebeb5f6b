"""Small made-up inputs for the rules with the most edge cases: metadata
blocks, glued keys, annotations, lists, skew-safe ranking and paging."""

import json
import random

from pyspark.sql import functions as F

from casebook.functions import sqlexpr as X
from casebook.operators import sections as sec
from casebook.operators.metrics import paged
from casebook.operators.ranking import rank_within
from tests import brute


def fields_of(spark, code):
    df = spark.createDataFrame([(code,)], "code string")
    r = df.select(F.expr(X.block_fields("code")).alias("f")).first()["f"]
    return [(x["line_no"], x["key"], x["value"]) for x in r]


def test_block_fields_edges(spark):
    # made-up metadata blocks for the test, with glued, misspelt and empty keys
    codes = [
        "  cycle: 1.1\n  cycle-date: 07-01-2025\n  severity: Low\n  assignee: Fentor\n  status: passed",
        "cycle: 1.10 CYCLE_DATE: 06-28-2025 assignee: A B   status: ",   # glued on one line
        "Execution Type: Automation\r\nscenario type :Negative\nrequirementID: REQ-1 priority: High",
        "title: \"a: b\"\nno colon here\n\nissue_id: BUG-1 created_date: 12-18-2025",
        "status:",
        "",
        "Test Case ID: TC-9 role: issue",
    ]
    for code in codes:
        assert fields_of(spark, code) == brute.block_fields(code), code
    f = fields_of(spark, codes[1])
    assert [k for _, k, _ in f] == ["cycle", "cycle-date", "assignee", "status"]
    assert f[2][2] == "A B" and f[3][2] is None


def test_glued_key_repair_is_idempotent(spark):
    code = "requirementID: R-1 Priority: High Tags: [a]  Scenario Type: x\ncycle: 1.1\tstatus: failed"
    df = spark.createDataFrame([(code,)], "code string")
    once = df.select(F.expr(X.delimit_glued("code")).alias("c")).first()["c"]
    assert once == "requirementID: R-1\nPriority: High\nTags: [a]\nScenario Type: x\ncycle: 1.1\nstatus: failed"
    twice = spark.createDataFrame([(once,)], "code string").select(
        F.expr(X.delimit_glued("code")).alias("c")).first()["c"]
    assert twice == once


def _doc(spark, tree):
    return spark.createDataFrame([("t1", "r1", json.dumps(tree))],
                                 "uniform_resource_transform_id string, uniform_resource_id string, cleaned_json string")


def test_annotations_and_lists(spark):
    # made-up document for the test
    tree = [{"section": {"depth": 1, "title": "P ", "body": [
        {"paragraph": "  @id X-1 trailing"}, {"paragraph": "@tenant"}, {"paragraph": "not @id"},
        {"paragraph": "**Steps**"},
        {"list": [{"item": [{"paragraph": "[x] one"}, {"list": [{"item": [{"paragraph": "[ ] one.a"}]}]}]},
                  {"item": [{"paragraph": "two"}]}]},
        {"paragraph": "text between"},
        {"list": [{"item": [{"paragraph": "[X] after text"}]}]},
        {"section": {"depth": 2, "title": "Child", "body": [{"paragraph": "@id CHILD"}]}}]}}]
    rows = sec.explode_sections(_doc(spark, tree))
    ann = [tuple(r) for r in sec.annotations(rows).orderBy("ordinal", "pos").select(
        "ordinal", "pos", "key", "value").collect()]
    assert ann == [(1, 1, "id", "X-1"), (1, 2, "tenant", None), (2, 1, "id", "CHILD")]
    ids = {r["ordinal"]: r["item_id"] for r in rows.collect()}
    assert ids == {1: "X-1", 2: "CHILD"}
    items = [tuple(r) for r in sec.list_items(rows).orderBy("list_no", "pos").select(
        "list_no", "pos", "label", "level", "checked", "text").collect()]
    assert items == [(1, 1, "Steps", 1, True, "one"), (1, 2, "Steps", 2, False, "one.a"),
                     (1, 3, "Steps", 1, None, "two"), (2, 1, "Steps", 1, True, "after text")]


def test_project_of_a_document(spark):
    # made-up documents for the test: the highest project names all sections, even if it has no title
    def project(depth, title, *body):
        return {"section": {"depth": depth, "title": title, "body": list(body)}}

    trees = [[project(3, "x"), project(2, " B ", project(3, "y")), project(2, "C")], [project(1, None), project(2, "B")],
             [project(3, "x")], [{"paragraph": "no section"}]]
    docs = spark.createDataFrame([(i, json.dumps(t)) for i, t in enumerate(trees)] + [(9, None)], "i int, cleaned_json string")
    roles = F.expr("array(named_struct('role', 'project', 'depth', 1), named_struct('role', 'project', 'depth', 2))")
    rows = sec.explode_sections(docs, roles=roles)
    got = [tuple(r) for r in rows.select("i", "ordinal", "project_name").orderBy("i", "ordinal").collect()]
    assert got == [(0, 1, "B"), (0, 2, "B"), (0, 3, "B"), (0, 4, "B"), (1, 1, None), (1, 2, None), (2, 1, None)]
    # Found once per document, below the step that lists its sections (plans print from the top).
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Generate inline") < plan.index("array_min")


def test_sections_read_for_their_fields_only(spark):
    # made-up document for the test, with odd nodes
    code = lambda text, **more: {"code_block": {"code": text, **more}}
    bodies = [[{"paragraph": " \t@id A x"}, {"paragraph": "@id B"}, code("cycle: 1.1\nstatus: failed", type="yaml"), code("cycle: 2")],
              [{"paragraph": None}, {"paragraph": 7}, {"paragraph": ["@id C"]}, {"code_block": "cycle: 3"}, {"code_block": {"type": "yaml"}}, code("cycle: 4")],
              [{"paragraph": "mail @id D"}, {"list": [{"item": [{"paragraph": "@id E"}]}]}, code(5)], [], "text", None, [None, 3, code(None)],
              [{"paragraph": "@owner me"}, {"paragraph": "@id F", "code_block": {"code": "status: passed"}}]]
    tree = [{"section": {"depth": 1, "title": "P", "body": [{"section": {"depth": 2, "title": None, "body": b}} for b in bodies]}}]
    docs = _doc(spark, tree).unionByName(spark.createDataFrame([("t2", "r2", None), ("t3", "r3", "[")], _doc(spark, tree).schema))
    roles = F.expr("array(named_struct('role', 'project', 'depth', 1), named_struct('role', 'evidence', 'depth', 2))")
    read = lambda d: [tuple(r) for r in sec.explode_sections(d, roles=roles).orderBy("ordinal").select(
        "uniform_resource_id", "ordinal", "depth", "title", "parent_ordinal", "end_ordinal", "item_id", "project_name", "role", sec.first_fields()).collect()]
    whole = read(docs)
    assert read(sec.read_sections(docs, fields_only=True)) == whole
    assert [r[6] for r in whole] == [None, "A", None, None, None, None, None, None, "F"]


def test_rank_within_spreads_a_hot_key(spark):
    rnd = random.Random(5)
    # one hot key holding most rows, many small keys, and ties broken by id
    data = [("hot", rnd.randint(0, 50), f"id{i:05d}") for i in range(3000)]
    data += [(f"k{j}", rnd.randint(0, 5), f"id{9000 + j:05d}") for j in range(300)]
    df = spark.createDataFrame(data, "k string, t int, id string").repartition(7)
    out = rank_within(df, ["k"], [F.col("t").desc(), F.col("id").desc()], name="rn", count_name="n")
    got = {(r["k"], r["id"]): (r["rn"], r["n"]) for r in out.collect()}
    want = {}
    by = {}
    for k, t, i in data:
        by.setdefault(k, []).append((t, i))
    for k, vs in by.items():
        for n, (t, i) in enumerate(sorted(vs, reverse=True), 1):
            want[(k, i)] = (n, len(vs))
    assert got == want
    # the range partitioning the numbering runs on spreads the hot key over tasks
    spread = (df.repartitionByRange(8, F.col("k"), F.col("t").desc(), F.col("id").desc())
              .filter(F.col("k") == "hot").select(F.spark_partition_id().alias("p")).distinct().count())
    assert spread > 1


def test_paging_is_stable_and_counts_all(spark):
    data = [(f"TC-{i % 37:03d}", f"doc{i:04d}") for i in range(500)]
    df = spark.createDataFrame(data, "test_case_id string, uniform_resource_id string")
    order = sorted(data)
    page = paged(df, ["test_case_id", "uniform_resource_id"], 25, 100).orderBy("row_no").collect()
    assert [(r["test_case_id"], r["uniform_resource_id"]) for r in page] == order[100:125]
    assert [r["row_no"] for r in page] == list(range(101, 126))
    assert {r["total_rows"] for r in page} == {500}
    assert paged(df, ["test_case_id", "uniform_resource_id"], 10, 500).count() == 0


def test_markdown_edges(spark):
    from casebook.sources import markdown as md
    # made-up plan files for the test: front matter, CRLF, headings inside
    # longer and nested fences, trailing spaces, and a fence that never closes
    doc1 = "\r\n".join([
        "---", "doc-classify: []", "# not a heading (front matter)", "---",
        "# Project ", "", "````markdown", "```yaml", "# inside four backticks", "```", "````",
        "## Case", "text", "", "~~~", "# inside tildes", "~~~~", "### Evidence  ", "- [x] done", ""])
    doc2 = "\n".join(["# Only", "```bash", "# never closed", "## still code"])
    df = spark.createDataFrame([("r1", "u1", doc1), ("r2", "u2", doc2)],
                               "uniform_resource_id string, uri string, content string") \
        .withColumn("created_at", F.current_timestamp())
    got = [tuple(r) for r in md.markdown_sections(df).orderBy("uniform_resource_id", "ordinal").select(
        "uniform_resource_id", "ordinal", "depth", "title", "own_text").collect()]
    assert got == [
        ("r1", 1, 1, "Project ", "````markdown\n```yaml\n# inside four backticks\n```\n````"),
        ("r1", 2, 2, "Case", "text\n\n~~~\n# inside tildes\n~~~~"),
        ("r1", 3, 3, "Evidence  ", "- [x] done"),
        ("r2", 1, 1, "Only", "```bash\n# never closed\n## still code"),
    ]
    unclosed = [tuple(r) for r in md.unclosed_fences(df).select("uniform_resource_id", "fence_line").collect()]
    assert unclosed == [("r2", 2)]


def test_issue_detail_is_empty_only_without_source(spark, data_dir):
    import os
    import tempfile
    from casebook.plans import queries as q
    empty_root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    none = q.load_issue_detail(spark, empty_root)
    assert none.count() == 0 and "testcase_id" in none.columns
    assert q.load_issue_detail(spark, os.path.join(data_dir, "sf0.01")).count() > 0
