"""Defects: issue blocks written inside plans, and tracker issues from the tap.

Embedded issues are code blocks (`role: issue`) anywhere in a current document,
read by the same field extractor as every other block. Tracker issues carry
JSON text in some columns; login, test case id, attachment link and repository
are drawn out with JSON and regex expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions import sqlexpr as X
from casebook.functions.fields import lower_trim, strict_date
from casebook.operators.sections import own_code_blocks

#: `**Test Case ID : [TC-...]**` as written in tracker issue bodies.
TEST_CASE_ID_RE = r"\*\*Test Case ID : \[(.*?)\]\*\*"
#: Repository segment of an issue URL: .../<owner>/<repo>/issues/<n>.
REPO_RE = r"/[^/]+/([^/]+)/issues/[^/]*$"


def embedded_issues(sections: DataFrame) -> DataFrame:
    """Issue rows from own code blocks of any section whose fields say
    `role: issue`; distinct over all output columns."""
    codes = F.col("_codes") if "_codes" in sections.columns else own_code_blocks("body")
    b = sections.select("uniform_resource_id", "uri", "project_name", F.explode(codes).alias("cb"))
    b = b.withColumn("_f", F.expr(X.block_fields("cb.code")))
    b = b.filter(F.expr("exists(_f, ff -> ff.key = 'role' AND lower(ff.value) = 'issue')"))

    def f(key: str):
        return F.expr(X.field("_f", key))

    title = F.regexp_replace(f("title"), r'^"(.*)"$', "$1")
    out = b.select("uniform_resource_id", "uri", "project_name",
                   f("issue-id").alias("issue_id"), f("test-case-id").alias("test_case_id"),
                   lower_trim(f("status")).alias("status"),
                   strict_date(f("created-date")).alias("created_date"), title.alias("title"))
    return out.filter(F.col("issue_id").isNotNull() & F.col("test_case_id").isNotNull()).distinct()


def open_issue_age(issues: DataFrame, cases: DataFrame, as_of: str) -> DataFrame:
    o = issues.filter((F.col("status") == "open") & F.col("created_date").isNotNull())
    c = cases.filter(F.col("test_case_id").isNotNull()).select(
        "test_case_id", F.col("uri").alias("case_uri"), "test_case_title")
    j = o.join(c, "test_case_id", "left")
    return j.select("issue_id", "test_case_id", "uri", "project_name", "created_date",
                    F.datediff(F.to_date(F.lit(as_of)), F.col("created_date")).alias("age_days"),
                    "case_uri", "test_case_title")


def open_issues_by_date(issues: DataFrame) -> DataFrame:
    o = issues.filter((F.col("status") == "open") & F.col("created_date").isNotNull())
    return o.groupBy("created_date", "project_name").agg(F.count(F.lit(1)).alias("n_open"))


def defect_counts(issues: DataFrame, p: str | None = None) -> DataFrame:
    st = F.col("status")
    aggs = [F.count(F.when(st == "open", 1)).alias("open_defects"),
            F.count(F.when(st == "closed", 1)).alias("closed_defects")]
    if p is None:
        return issues.groupBy("project_name").agg(*aggs)
    m = issues.filter(F.lower("project_name").contains(p.lower()))
    return m.agg(*aggs).select(F.lit(p).alias("project_name"), "open_defects", "closed_defects")


def defect_listing(issues: DataFrame, project: str | None, state: str) -> DataFrame:
    d = issues.filter(F.col("status") == state)
    if project is not None:
        d = d.filter(F.col("project_name") == project)
    return d.select("issue_id", "test_case_id", "title", "created_date", "status", "uri")


def load_issue_detail(raw: DataFrame) -> DataFrame:
    """Tracker issues with assignee and owner logins, test case id, first
    attachment link and repository name drawn from the raw fields."""
    body = F.col("body")
    at = F.instr(body, "http")
    tail = F.substring(body, at, 2147483647)
    link = F.regexp_extract(tail, r'^[^")]*', 0)
    tc = F.regexp_extract(body, TEST_CASE_ID_RE, 1)
    return raw.select(
        F.col("number").alias("id"),
        F.get_json_object("assignee", "$.login").alias("assignee"),
        F.get_json_object("user", "$.login").alias("owner"),
        F.when(body.rlike(TEST_CASE_ID_RE), tc).alias("testcase_id"),
        F.col("title").alias("testcase_description"),
        F.when(at > 0, link).alias("attachment_url"),
        "html_url", "author_association", "created_at",
        F.lower("state").alias("state"), F.lit("GIT").alias("external_source"),
        F.nullif(F.regexp_extract("html_url", REPO_RE, 1), F.lit("")).alias("project_name"))


def issue_fields(detail: DataFrame, project: str | None = None, testcase_id: str | None = None,
                 issue_id: int | None = None) -> DataFrame:
    """Each issue as labelled field rows for a detail page."""
    d = detail
    if project is not None:
        d = d.filter(F.col("project_name") == project)
    if testcase_id is not None:
        d = d.filter(F.col("testcase_id") == testcase_id)
    if issue_id is not None:
        d = d.filter(F.col("id") == issue_id)
    created = F.date_format(F.to_utc_timestamp(F.try_to_timestamp(F.col("created_at")), F.current_timezone()), "MM-dd-yyyy")
    none = F.lit(None).cast("string")
    def row(no: int, title: str, description, link):
        return F.struct(F.lit(no).alias("field_no"), F.lit(title).alias("title"),
                        description.alias("description"), link.alias("link"))

    rows = F.array(
        row(1, "Description", F.col("testcase_description"), none),
        row(2, "Assignee", F.col("assignee"), none),
        row(3, "State", F.col("state"), none),
        row(4, "Created at", created, none),
        row(5, "Author Association", F.col("author_association"), none),
        row(6, "OWNER", F.col("owner"), none),
        row(7, "Attachment", none, F.col("attachment_url")))
    x = d.select("id", "project_name", "testcase_id", F.explode(rows).alias("r"))
    x = x.filter((F.col("r.field_no") != 7) | (F.coalesce(F.col("r.link"), F.lit("")) != ""))
    return x.select("id", "project_name", "testcase_id", F.col("r.field_no").alias("field_no"),
                    F.col("r.title").alias("title"), F.col("r.description").alias("description"),
                    F.col("r.link").alias("link"))


#: The same result in plain SQL (DuckDB, tables as views): load_issue_detail.
ISSUE_DETAIL_SQL = r"""
SELECT number AS id, json_extract_string(assignee, '$.login') AS assignee,
       json_extract_string("user", '$.login') AS owner,
       CASE WHEN regexp_matches(body, '\*\*Test Case ID : \[(.*?)\]\*\*')
            THEN regexp_extract(body, '\*\*Test Case ID : \[(.*?)\]\*\*', 1) END AS testcase_id,
       title AS testcase_description,
       CASE WHEN strpos(body, 'http') > 0
            THEN regexp_extract(substr(body, strpos(body, 'http')), '^[^")]*', 0) END AS attachment_url,
       html_url, author_association, created_at, lower(state) AS state, 'GIT' AS external_source,
       nullif(regexp_extract(html_url, '/[^/]+/([^/]+)/issues/[^/]*$', 1), '') AS project_name
FROM github_issues
"""
