"""Named reports: each takes (spark, root) plus optional parameters and returns
a DataFrame over the tables below `root` (`<root>/<table>.parquet`).

These are the entry points a data team schedules or calls from a page. Optional
parameters default to "all" (no filter); required dates default to fixed values
so a run never depends on the clock. Reports with a parameter `hub` read current
sections from that stored hub (casebook.streaming.report_hub) if it is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.functions.tree import is_valid_json
from casebook.operators import documents as docs
from casebook.operators import drift
from casebook.operators import evidence as ev
from casebook.operators import findings as fnd
from casebook.operators import issues as iss
from casebook.operators import metadata as meta
from casebook.operators import metrics as met
from casebook.operators import records as rec
from casebook.operators import regression_sets as sets
from casebook.operators import revisions as rev
from casebook.operators import run_evidence as runev
from casebook.operators import sections as sec
from casebook.operators import tracking as trk
from casebook.plans.corpus import Corpus
from casebook.session import durable
from casebook.sources import markdown as md
from casebook.sources import runs as rr
from casebook.sources import tap as tp
from casebook.sources.tables import empty_table, read_table, table_exists
from casebook.streaming import report_hub

DEFAULT_AS_OF_DATE = "2026-01-01"
DEFAULT_AS_OF_TIME = "2026-01-01 00:00:00"
DEFAULT_ROLE_MAP = [(1, "plan"), (2, "suite"), (3, "case"), (4, "evidence")]


def _c(spark: SparkSession, root: str, hub: str | None = None) -> Corpus:
    return Corpus(spark, root, hub)


# -- sources and documents ------------------------------------------------
def resource_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ingested versions joined to their parser output and file name (known modification time only)."""
    c = _c(spark, root)
    return docs.resource_documents(c.resource, c.transform, c.path)


def clean_content(spark: SparkSession, root: str) -> DataFrame:
    """Parser output unwrapped to JSON text, with validity and the number of section objects."""
    return docs.clean_content(_c(spark, root).transform)


def role_map(spark: SparkSession, root: str) -> DataFrame:
    """Heading-depth to role pairs declared in each version's front matter."""
    return sec.role_map(_c(spark, root).resource)


def tree_sections(spark: SparkSession, root: str) -> DataFrame:
    """One row per section of every valid parser tree, in document order, with parent links."""
    return sec.tree_sections(docs.clean_content(_c(spark, root).transform))


def _all_sections(spark: SparkSession, root: str) -> DataFrame:
    """Section rows (with own body) of every transform with valid JSON."""
    cc = docs.clean_content(_c(spark, root).transform).filter("is_valid")
    return sec.explode_sections(cc.select("uniform_resource_transform_id", "uniform_resource_id",
                                          "cleaned_json"))


def annotations(spark: SparkSession, root: str) -> DataFrame:
    """`@key value` annotations in each section's own paragraphs."""
    return sec.annotations(_all_sections(spark, root))


def section_metadata(spark: SparkSession, root: str) -> DataFrame:
    """All metadata of each section: every annotation on a line, and nested values of
    yaml, json and json5 blocks."""
    return meta.section_metadata(_all_sections(spark, root))


def code_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Fenced code blocks of each section's own body with language and info word."""
    return sec.code_blocks(_all_sections(spark, root))


def list_items(spark: SparkSession, root: str) -> DataFrame:
    """Checklist items of each section's own lists with label, nesting level and checkbox state."""
    return sec.list_items(_all_sections(spark, root))


def block_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every `key: value` line of every code block, keys normalised, glued lines split."""
    from casebook.functions import sqlexpr as X
    b = code_blocks(spark, root)
    x = b.select("uniform_resource_transform_id", "ordinal", "block_no",
                 F.explode(F.expr(X.block_fields("code"))).alias("f"))
    return x.select("uniform_resource_transform_id", "ordinal", "block_no",
                    F.col("f.line_no").alias("line_no"), F.col("f.key").alias("key"),
                    F.col("f.value").alias("value"))


def delimit_glued_keys(spark: SparkSession, root: str) -> DataFrame:
    """Metadata blocks of current documents whose glued lines need line breaks, with the repair."""
    from casebook.functions.fields import delimit_glued
    c = _c(spark, root)
    s = sec.explode_sections(c.snapshot())
    b = sec.code_blocks(s)
    r = b.select("uniform_resource_transform_id", "ordinal", "block_no", "code",
                 delimit_glued(F.col("code")).alias("repaired_code"))
    return r.filter(F.col("code") != F.col("repaired_code"))


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every ingested version of every file with its rank (1 = newest) and version count."""
    c = _c(spark, root)
    return docs.version_history(c.resource, c.transform, c.path)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every file with the cleaned JSON of its parser output."""
    c = _c(spark, root)
    return docs.latest_snapshot(c.resource, c.transform, c.path)


def ingestion_times(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ingestion times with the number of versions ingested at each."""
    c = _c(spark, root)
    return docs.ingestion_times(c.resource, c.transform, c.path)


def section_history(spark: SparkSession, root: str) -> DataFrame:
    """Section rows of every ingested version with the version's rank."""
    s = sec.explode_sections(_c(spark, root).history_docs())
    return s.select("uniform_resource_id", "uri", "rn", "ingested_at", "ordinal", "depth", "title")


def section_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """Numbered own paragraphs of every section of current documents."""
    return sec.section_paragraphs(sec.explode_sections(_c(spark, root).snapshot()))


# -- classification and records ------------------------------------------
def classified_sections(spark: SparkSession, root: str) -> DataFrame:
    """Sections of current documents with their roles, @id and document project."""
    return _c(spark, root).classified().select(
        "uniform_resource_id", "uri", "ordinal", "depth", "title", "role", "item_id", "project_name")


def role_history(spark: SparkSession, root: str) -> DataFrame:
    """Classified sections of every ingested version with the version's rank."""
    return _c(spark, root).classified_history().select(
        "uniform_resource_id", "uri", "rn", "ingested_at", "ordinal", "depth", "title", "role", "item_id")


def remap_roles(spark: SparkSession, root: str, role_map_pairs: list[tuple[int, str]] | None = None) -> DataFrame:
    """Sections of current documents under the given (depth, role) pairs instead of their own map."""
    return _c(spark, root).classified(role_pairs=DEFAULT_ROLE_MAP if role_map_pairs is None else role_map_pairs).select(
        "uniform_resource_id", "ordinal", "depth", "title", "role", "item_id")


def project_sections(spark: SparkSession, root: str) -> DataFrame:
    """Project sections of current documents with id and tenant."""
    return rec.project_sections(_c(spark, root).classified())


def evidence_records(spark: SparkSession, root: str, hub: str | None = None) -> DataFrame:
    """One typed evidence record per evidence section of current documents."""
    return _c(spark, root, hub).evidence_records()


def evidence_records_history(spark: SparkSession, root: str) -> DataFrame:
    """Evidence records of every ingested version with rank and ingestion time."""
    return _c(spark, root).evidence_records_history().select(
        "uniform_resource_id", "uniform_resource_transform_id", "uri", "rn", "ingested_at", "ordinal",
        "project_name", "test_case_id", "cycle", "cycle_date", "severity", "assignee", "status", "issue_id")


def case_records(spark: SparkSession, root: str, hub: str | None = None) -> DataFrame:
    """One record per test-case section of current documents with its metadata fields."""
    return _c(spark, root, hub).case_records()


def suite_records(spark: SparkSession, root: str) -> DataFrame:
    """One record per suite section of current documents with its metadata fields."""
    return rec.suite_records(_c(spark, root).classified())


def plan_records(spark: SparkSession, root: str) -> DataFrame:
    """One record per plan section of current documents with its metadata fields."""
    return rec.plan_records(_c(spark, root).classified())


def case_overview(spark: SparkSession, root: str) -> DataFrame:
    """Heading, depth, first metadata block and own-node counts of every case section."""
    return rec.case_overview(_c(spark, root).classified())


def case_master(spark: SparkSession, root: str) -> DataFrame:
    """Description, preconditions, steps and expected results of every case, found by label."""
    return rec.case_master(_c(spark, root).classified())


def case_details(spark: SparkSession, root: str, case_id: str | None = None,
                 execution_type: str | None = None) -> DataFrame:
    """Readable case detail with numbered preconditions, steps and expected results."""
    return rec.case_details(_c(spark, root).classified(), case_id, execution_type)


def plan_requirements(spark: SparkSession, root: str) -> DataFrame:
    """Requirement declared in each plan and the text that follows the declaration."""
    return rec.plan_requirements(_c(spark, root).classified())


def suite_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive text after each suite's metadata block."""
    return rec.suite_bodies(_c(spark, root).classified())


def plan_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Text after each plan's metadata block, up to the next @id paragraph."""
    return rec.plan_bodies(_c(spark, root).classified())


def _optional(df: DataFrame, col: str, value: str | None) -> DataFrame:
    return df if value is None else df.filter(F.col(col) == value)


def requirement_paragraphs(spark: SparkSession, root: str, project: str | None = None,
                           requirement: str | None = None) -> DataFrame:
    """Numbered requirement paragraphs of plans (optionally one project and requirement)."""
    cl = _c(spark, root).classified()
    p = _optional(cl.filter(F.col("role") == "plan"), "project_name", project)
    p = p.withColumn("_blk", rec.requirement_block("body")).filter(F.col("_blk").isNotNull())
    p = p.withColumn("_req", rec.field("_blk.f", "requirementid"))
    p = _optional(p, "_req", requirement)
    p = p.select("uniform_resource_id", F.col("ordinal").alias("plan_ordinal"), F.col("item_id").alias("plan_id"),
                 "body", "_blk")
    return rec._numbered(p, ["uniform_resource_id", "plan_ordinal", "plan_id"],
                         rec.requirement_paragraph_list("body"))


def suite_paragraphs(spark: SparkSession, root: str, project: str | None = None,
                     suite_id: str | None = None) -> DataFrame:
    """Numbered descriptive paragraphs of suites (optionally one project and suite)."""
    cl = _c(spark, root).classified()
    s = _optional(_optional(cl.filter(F.col("role") == "suite"), "project_name", project), "item_id", suite_id)
    s = s.select("uniform_resource_id", F.col("ordinal").alias("suite_ordinal"), "body")
    return rec._numbered(s, ["uniform_resource_id", "suite_ordinal"],
                         rec.paragraphs_after_first_block("body"))


def plan_paragraphs(spark: SparkSession, root: str, project: str | None = None,
                    plan_id: str | None = None) -> DataFrame:
    """Numbered paragraphs of plans, each plan's own only (optionally one project and plan)."""
    cl = _c(spark, root).classified()
    s = _optional(_optional(cl.filter(F.col("role") == "plan"), "project_name", project), "item_id", plan_id)
    s = s.select("uniform_resource_id", F.col("ordinal").alias("plan_ordinal"), "body")
    return rec._numbered(s, ["uniform_resource_id", "plan_ordinal"], rec.plan_body_paragraphs("body"))


def suite_case_membership(spark: SparkSession, root: str) -> DataFrame:
    """Each case with the suite it sits under in its document."""
    return rec.suite_case_membership(_c(spark, root).classified())


def plan_case_membership(spark: SparkSession, root: str) -> DataFrame:
    """Cases that follow a plan before the next suite, with that plan."""
    return rec.plan_case_membership(_c(spark, root).classified())


def case_count(spark: SparkSession, root: str, hub: str | None = None) -> DataFrame:
    """Per current document: project, strategy/plan/suite titles and number of cases."""
    c = _c(spark, root, hub)
    cl = c.classified_hub()
    counted = rec.case_count(cl).drop("uri", "project_name")
    d = c.snapshot().select("uniform_resource_id", "uri")
    # Documents without sections keep a row with zero cases.
    proj = cl.select("uniform_resource_id", "project_name").distinct()
    j = d.join(counted, "uniform_resource_id", "left").join(proj, "uniform_resource_id", "left")
    return j.select("uniform_resource_id", "uri", "project_name", "strategies", "plans", "suites",
                    F.coalesce("n_cases", F.lit(0)).cast("long").alias("n_cases"))


def evidence_nesting_violations(spark: SparkSession, root: str) -> DataFrame:
    """Evidence sections that wrongly have sections beneath them."""
    return rec.evidence_nesting_violations(_c(spark, root).classified_hub())


def _known_paths(spark: SparkSession, root: str) -> DataFrame:
    known = read_table(spark, root, "uniform_resource").select(F.col("uri").alias("path"))
    if table_exists(spark, root, "run_result"):
        known = known.unionByName(read_table(spark, root, "run_result").select(F.col("uri").alias("path")))
    return known


def evidence_links(spark: SparkSession, root: str) -> DataFrame:
    """Attachment links under evidence sections, flagged when no ingested file matches."""
    return rec.evidence_links(_c(spark, root).classified(), _known_paths(spark, root))


# -- evidence state ------------------------------------------------------
def rebuild_evidence_tables(spark: SparkSession, root: str, version_order: bool = False, hub: str | None = None) -> DataFrame:
    """The case-status table: one row per case with its latest evidence.
    Cycles compare as text, with `version_order` as versions (1.9 < 1.10)."""
    return _c(spark, root, hub).case_status(version_order)


def latest_evidence(spark: SparkSession, root: str, version_order: bool = False, hub: str | None = None) -> DataFrame:
    """The evidence with the highest cycle for every case of every current document.
    Cycles compare as text, with `version_order` as versions (1.9 < 1.10)."""
    return _c(spark, root, hub).latest_evidence(version_order)


def case_evidence_json(spark: SparkSession, root: str, hub: str | None = None) -> DataFrame:
    """All evidence of each case of a current document as one ordered list."""
    return ev.case_evidence_json(_c(spark, root, hub).evidence_records())


def decided_case_status(spark: SparkSession, root: str, hub: str | None = None) -> DataFrame:
    """Evidence rows of each case's highest decided cycle (passed, failed, reopen)."""
    return ev.decided_case_status(rec.evidence_records(_c(spark, root, hub).classified_hub()))


def evidence_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version's evidence with the case title and ingestion time."""
    return ev.evidence_history(_c(spark, root).classified_history())


def evidence_changes(spark: SparkSession, root: str) -> DataFrame:
    """Cases whose state in the latest ingestion batch changed or is new, with the previous state."""
    c = _c(spark, root)
    return ev.evidence_changes(ev.version_states(c.evidence_records_history(ranked=False)),
                               c.latest_ingestion())


def evidence_as_of(spark: SparkSession, root: str, hub: str | None = None) -> DataFrame:
    """For every ingestion time, each case's state in the newest version ingested by then."""
    return _c(spark, root, hub).evidence_as_of()


def project_history(spark: SparkSession, root: str) -> DataFrame:
    """Projects named by each file over its versions, with first and last sighting."""
    h = _c(spark, root).classified_history(ranked=False).filter(F.col("role") == "project")
    h = h.select("uri", F.trim("title").alias("project_name"), "uniform_resource_id", "ingested_at")
    return h.groupBy("uri", "project_name").agg(
        F.min("ingested_at").alias("first_seen"), F.max("ingested_at").alias("last_seen"),
        F.count_distinct("uniform_resource_id").alias("n_versions"))


def plan_changes(spark: SparkSession, root: str) -> DataFrame:
    """Cases that each new version of a plan added, removed or edited."""
    c = _c(spark, root)
    valid = c.history_docs(ranked=False).filter(is_valid_json(F.col("cleaned_json")))
    cases = rev.version_cases(sec.explode_sections(valid, roles=sec.role_entries(F.col("frontmatter"))))
    return rev.plan_changes(valid, cases)


# -- issues --------------------------------------------------------------
def embedded_issues(spark: SparkSession, root: str) -> DataFrame:
    """Defect blocks written inside current documents, tied to their test case."""
    return iss.embedded_issues(_c(spark, root).classified())


def open_issue_age(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF_DATE, hub: str | None = None) -> DataFrame:
    """Age in days of each open embedded defect at `as_of`, with the case it belongs to."""
    c = _c(spark, root, hub)
    cl = c.classified_hub()
    return iss.open_issue_age(iss.embedded_issues(cl), rec.case_records(cl), as_of)


def open_issues_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Open embedded defects per creation date and project."""
    return iss.open_issues_by_date(embedded_issues(spark, root))


def defect_counts(spark: SparkSession, root: str, p: str | None = None) -> DataFrame:
    """Open and closed defect counts per project, or for projects containing `p`."""
    return iss.defect_counts(embedded_issues(spark, root), p)


def defect_listing(spark: SparkSession, root: str, project: str | None = None,
                   state: str = "open") -> DataFrame:
    """Defects of one project (all projects by default) in one state."""
    return iss.defect_listing(embedded_issues(spark, root), project, state)


def _github_issues(spark: SparkSession, root: str) -> DataFrame:
    if table_exists(spark, root, "github_issues"):
        return read_table(spark, root, "github_issues")
    return empty_table(spark, "github_issues")


def load_issue_detail(spark: SparkSession, root: str) -> DataFrame:
    """Tracker issues with logins, test case id, attachment link and repository."""
    return iss.load_issue_detail(_github_issues(spark, root))


def issue_fields(spark: SparkSession, root: str, project: str | None = None,
                 testcase_id: str | None = None, issue_id: int | None = None) -> DataFrame:
    """Tracker issues as labelled field rows for a detail page."""
    return iss.issue_fields(load_issue_detail(spark, root), project, testcase_id, issue_id)


def open_issues_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per repository, open tracked issues and the newest creation time among them."""
    return trk.open_issues_summary(read_table(spark, root, "github_issue"))


# -- tracking tables -------------------------------------------------------
def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every breach of the tracking tables' keys, uniqueness, not-null and value rules."""
    tables = {n: read_table(spark, root, n) for n in trk.RULES}
    return trk.constraint_violations(tables)


def apply_project_defaults(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF_TIME) -> DataFrame:
    """Project tracking rows with declared defaults filled in (status, creation time)."""
    return trk.apply_project_defaults(read_table(spark, root, "custom_project"), as_of)


def merge_issue_batch(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF_TIME) -> DataFrame:
    """The issue tracking table after inserting the batch's valid new issues."""
    return trk.merge_issue_batch(read_table(spark, root, "github_issue"),
                                 read_table(spark, root, "issue_batch"), as_of)


# -- runs and tap ----------------------------------------------------------
def ingest_run_results(spark: SparkSession, root: str) -> DataFrame:
    """Run result files as runs with measured durations, files read twice counted once."""
    return rr.ingest_run_results(read_table(spark, root, "run_result"))


def run_steps(spark: SparkSession, root: str) -> DataFrame:
    """One row per step of every automated run."""
    return rr.run_steps(read_table(spark, root, "run_result"))


def run_notes(spark: SparkSession, root: str) -> DataFrame:
    """One record per manual run note: case, run date, environment and summary status."""
    return rr.run_notes(read_table(spark, root, "uniform_resource"))


def run_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile run duration per test case."""
    return met.run_duration_quantiles(read_table(spark, root, "run_result"))


def ingest_tap_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records of the selected streams from the tap's JSON-lines log."""
    return tp.stream_records(tp.parse_messages(read_table(spark, root, "tap_message")))


def tap_bookmark(spark: SparkSession, root: str) -> DataFrame:
    """The bookmark a new tap run resumes from: the last STATE message."""
    return tp.tap_bookmark(tp.parse_messages(read_table(spark, root, "tap_message")))


def tap_issues_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Issues from the tap log, the last message per issue id winning."""
    return tp.upsert_issues(tp.issue_rows(ingest_tap_messages(spark, root)))


def ingest_markdown_plans(spark: SparkSession, root: str) -> DataFrame:
    """Section rows read directly from the raw Markdown of every version."""
    return md.ingest_markdown_plans(read_table(spark, root, "uniform_resource"))


# -- metrics ---------------------------------------------------------------
def success_rate(spark: SparkSession, root: str, project: str | None = None, hub: str | None = None) -> DataFrame:
    """Per project, passed and failed cases and their share of all cases."""
    return met.success_rate(_optional(_c(spark, root, hub).case_status(), "project_name", project))


def decided_percentage(spark: SparkSession, root: str, project: str | None = None, hub: str | None = None) -> DataFrame:
    """Per project, passed versus failed share among decided evidence."""
    return met.decided_percentage(_optional(decided_case_status(spark, root, hub), "project_name", project))


def execution_share(spark: SparkSession, root: str, project: str | None = None, hub: str | None = None) -> DataFrame:
    """Per project, automated and manual cases and their share."""
    return met.execution_share(_optional(_c(spark, root, hub).case_records(), "project_name", project))


def cycle_summary(spark: SparkSession, root: str, project: str | None = None, hub: str | None = None) -> DataFrame:
    """Evidence records per cycle, cycle date and project."""
    return met.cycle_summary(_optional(_c(spark, root, hub).evidence_records(), "project_name", project))


def failure_pass_rate(spark: SparkSession, root: str, project: str | None = None, hub: str | None = None) -> DataFrame:
    """Per project, percent of distinct cases failed or reopened, and its complement."""
    return met.failure_pass_rate(_optional(_c(spark, root, hub).case_status(), "project_name", project))


def assignee_rollup(spark: SparkSession, root: str, project: str | None = None,
                    assignee: str | None = None, hub: str | None = None) -> DataFrame:
    """Per assignee, total, passed, failed and closed cases."""
    return met.assignee_rollup(_c(spark, root, hub).case_status(), project, assignee)


def requirement_traceability(spark: SparkSession, root: str, project: str | None = None, hub: str | None = None) -> DataFrame:
    """Per requirement, cases tracing to it and how many passed, failed or closed."""
    return met.requirement_traceability(_c(spark, root, hub).case_status(), project)


def unassigned_rollup(spark: SparkSession, root: str, hub: str | None = None) -> DataFrame:
    """Counts of cases whose latest evidence has no assignee."""
    return met.unassigned_rollup(_c(spark, root, hub).case_status())


def cycle_history(spark: SparkSession, root: str, date_from: str = "2024-01-01",
                  date_to: str = "2025-12-31", project: str | None = None, hub: str | None = None) -> DataFrame:
    """Per cycle and date in a range, distinct evidence states over all versions."""
    return met.cycle_history(_c(spark, root, hub).evidence_of_all_versions(), date_from, date_to, project)


def assignee_productivity(spark: SparkSession, root: str, project: str | None = None, hub: str | None = None) -> DataFrame:
    """Cases whose latest evidence each assignee holds."""
    return met.assignee_productivity(_c(spark, root, hub).latest_evidence(), project)


def project_dashboard(spark: SparkSession, root: str, project: str | None = None, hub: str | None = None) -> DataFrame:
    """One row of home-page cards per project."""
    c = _c(spark, root, hub)
    cl = _optional(c.classified_hub(), "project_name", project)
    return met.project_dashboard(ev.case_status(cl), iss.embedded_issues(cl), rec.suite_records(cl),
                                 rec.plan_records(cl))


def suite_case_totals(spark: SparkSession, root: str, project: str | None = None,
                      uri: str | None = None, hub: str | None = None) -> DataFrame:
    """Suites with their document-wide and own case counts."""
    cl = _c(spark, root, hub).classified_hub()
    if uri is not None:
        cl = cl.filter(F.col("uri") == uri)
    per_doc = (cl.filter(F.col("role") == "case").groupBy("uniform_resource_id")
               .agg(F.count(F.lit(1)).alias("doc_cases")))
    return met.suite_case_totals(rec.suite_records(cl), per_doc, rec.suite_case_membership(cl), project)


def plan_suite_totals(spark: SparkSession, root: str, project: str | None = None, hub: str | None = None) -> DataFrame:
    """Plans with the number of suites in their document."""
    cl = _c(spark, root, hub).classified_hub()
    return met.plan_suite_totals(rec.plan_records(cl), rec.suite_records(cl), project)


def requirement_evidence_matrix(spark: SparkSession, root: str, hub: str | None = None) -> DataFrame:
    """Requirement to case to latest evidence to automated runs, gaps visible."""
    c = _c(spark, root, hub)
    cl = c.classified_hub()
    return met.requirement_evidence_matrix(rec.case_records(cl), ev.latest_evidence(rec.evidence_records(cl)),
                                           read_table(spark, root, "run_result"))


# -- listings and page parameters -------------------------------------------
def cases_by_status(spark: SparkSession, root: str, group: str = "all",
                    project: str | None = None, hub: str | None = None) -> DataFrame:
    """Cases of a status group (all, passed, failed, defects, todo, reopened)."""
    return met.cases_by_status(_c(spark, root, hub).case_status(), group, project)


def cases_by_cycle(spark: SparkSession, root: str, cycle: str | None = None,
                   status: str | None = None, project: str | None = None, hub: str | None = None) -> DataFrame:
    """Evidence with its case's title and requirement, optionally for one cycle, status and project."""
    cl = _optional(_c(spark, root, hub).classified_hub(), "project_name", project)
    e = _optional(_optional(rec.evidence_records(cl), "cycle", cycle), "status", status)
    e = e.filter(F.col("test_case_id").isNotNull()).select(
        "uniform_resource_id", F.col("ordinal").alias("evidence_ordinal"), "test_case_id", "cycle",
        "cycle_date", "status", "assignee")
    cs = rec.case_records(cl).filter(F.col("test_case_id").isNotNull()).select(
        "uniform_resource_id", F.col("ordinal").alias("case_ordinal"), "test_case_id", "test_case_title",
        "requirement_id")
    j = e.join(cs, ["uniform_resource_id", "test_case_id"])
    return j.select("uniform_resource_id", "evidence_ordinal", "case_ordinal", "test_case_id", "test_case_title",
                    "requirement_id", "cycle", "cycle_date", "status", "assignee")


def cases_by_requirement(spark: SparkSession, root: str, requirement: str | None = None,
                         status: str | None = None, hub: str | None = None) -> DataFrame:
    """Cases tracing to one requirement (all by default), optionally with one status."""
    s = _optional(_optional(_c(spark, root, hub).case_status(), "requirement_id", requirement),
                  "test_case_status", status)
    return s.select("uniform_resource_id", "test_case_id", "test_case_title", "project_name", "requirement_id",
                    "test_case_status")


def cases_by_assignee(spark: SparkSession, root: str, assignee: str | None = None,
                      status: str | None = None, hub: str | None = None) -> DataFrame:
    """Cases whose latest evidence belongs to an assignee, optionally with one status."""
    s = _optional(_optional(_c(spark, root, hub).case_status(), "latest_assignee", assignee),
                  "test_case_status", status)
    return s.select("uniform_resource_id", "test_case_id", "test_case_title", "project_name", "latest_assignee",
                    "test_case_status")


def cases_by_execution(spark: SparkSession, root: str, execution_type: str = "Automation", hub: str | None = None) -> DataFrame:
    """Automated or manual cases with their current status."""
    cl = _c(spark, root, hub).classified_hub()
    cs = rec.case_records(cl).filter(F.lower("execution_type") == execution_type.lower())
    st = ev.case_status(cl).select(F.col("uniform_resource_id").alias("status_uniform_resource_id"),
                                   "test_case_id", "project_name", "test_case_status")
    j = cs.join(st, ["test_case_id", "project_name"])
    return j.select("uniform_resource_id", F.col("ordinal").alias("case_ordinal"), "status_uniform_resource_id",
                    "test_case_id", "test_case_title", "project_name", "execution_type", "test_case_status")


def paged_case_listing(spark: SparkSession, root: str, group: str = "all", project: str | None = None,
                       limit: int = 50, offset: int = 0, hub: str | None = None) -> DataFrame:
    """One page of a case listing in a stable order, with the total row count."""
    rows = met.cases_by_status(_c(spark, root, hub).case_status(), group, project)
    page = met.paged(rows, ["test_case_id", "uniform_resource_id"], limit, offset)
    return page.select("row_no", "uniform_resource_id", "test_case_id", "test_case_title", "test_case_status",
                       "total_rows")


def project_options(spark: SparkSession, root: str) -> DataFrame:
    """Choices for a project selector, with a prompt entry when there are several."""
    return met.project_options(rec.project_sections(_c(spark, root).classified()))


def assignee_options(spark: SparkSession, root: str, project: str | None = None, hub: str | None = None) -> DataFrame:
    """Choices for an assignee selector: ALL first, then every assignee."""
    return met.assignee_options(_c(spark, root, hub).case_status(), project)


def default_project(spark: SparkSession, root: str, requested: str | None = None) -> DataFrame:
    """The project a page shows: the only one, else the requested one."""
    return met.default_project(project_options(spark, root), requested)


# -- findings --------------------------------------------------------------
def flaky_cases(spark: SparkSession, root: str) -> DataFrame:
    """Automated cases that both pass and fail within one cycle, with flips, streaks and main error."""
    return fnd.flaky_cases(read_table(spark, root, "run_result"))


def cycle_regressions(spark: SparkSession, root: str, project: str | None = None, hub: str | None = None) -> DataFrame:
    """Cases that passed in one cycle and failed in the next, and whether they passed again later."""
    return fnd.cycle_regressions(_optional(_c(spark, root, hub).evidence_records(), "project_name", project))


def audit_rewritten_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Recorded results that a later version of their file altered or deleted."""
    c = _c(spark, root)
    return fnd.rewritten_evidence(c.evidence_records_history(ranked=False), c.versions(ranked=False))


def reconcile_defects(spark: SparkSession, root: str, hub: str | None = None) -> DataFrame:
    """Failures without an open defect, open defects of passed cases and defects of unknown cases."""
    cl = _c(spark, root, hub).classified_hub()
    return fnd.reconcile_defects(ev.case_status(cl), iss.embedded_issues(cl), load_issue_detail(spark, root))


def validate_plans(spark: SparkSession, root: str) -> DataFrame:
    """Breaches of the authoring rules in current documents, one row each."""
    return fnd.plan_breaches(_c(spark, root).classified(), _known_paths(spark, root))


# -- incremental forms -------------------------------------------------------
def incremental_case_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest evidence per (uri, case) kept by a stream of versions (see
    casebook.streaming.case_status)."""
    from casebook.streaming.case_status import incremental_case_status as run
    return run(spark, root)


def refresh_report_hub(spark: SparkSession, root: str) -> DataFrame:
    """The stored hub of current sections with their fields, built by a stream of
    versions (see casebook.streaming.report_hub)."""
    return report_hub.refresh_report_hub(spark, root)


def refresh_case_history(spark: SparkSession, root: str) -> DataFrame:
    """When each state of each case was valid, kept in the stored hub so that reports
    on the past parse nothing."""
    return report_hub.refresh_case_history(spark, root)


def smallest_test_set(spark: SparkSession, root: str) -> DataFrame:
    """Few test cases of each project that cover all its requirements and planned steps."""
    return sets.smallest_test_set(sets.covering_cases(_c(spark, root).classified()))


def execution_drift(spark: SparkSession, root: str) -> DataFrame:
    """Passed automated runs that did not carry out the steps their case plans."""
    return drift.execution_drift(_c(spark, root).classified(), read_table(spark, root, "run_result"))


def record_run_evidence(spark: SparkSession, root: str, hub: str | None = None) -> DataFrame:
    """Evidence sections that current plans lack for automated runs, as Markdown
    (casebook.plans.jobs.write_run_evidence writes the plans that hold them)."""
    c = _c(spark, root, hub)
    cl = c.classified_hub()
    return runev.missing_evidence(cl, sec.role_map(c.resource), rec.evidence_records(cl),
                                  rr.ingest_run_results(read_table(spark, root, "run_result")))


def discover_roles(spark: SparkSession, root: str) -> DataFrame:
    """Inferred heading roles of the newest version of every file (documents
    with their own map are included and flagged, so the inference can be
    checked against them)."""
    from casebook.operators.discovery import discover_roles as infer
    c = _c(spark, root)
    first = c.transform.groupBy("uniform_resource_id").agg(
        F.min("uniform_resource_transform_id").alias("uniform_resource_transform_id"))
    v = c.resource.select("uniform_resource_id", "uri", "last_modified_at", "frontmatter").join(
        first, "uniform_resource_id")
    newest = v.groupBy("uri").agg(F.max_by(F.struct("uniform_resource_id", "uniform_resource_transform_id",
                                                    "frontmatter"),
                                           F.struct("last_modified_at", "uniform_resource_id")).alias("v"))
    docs_ = docs.with_cleaned_json(newest.select("uri", "v.*"), c.transform)
    s = sec.explode_sections(docs_.withColumn(
        "has_declared_map", F.size(sec.role_entries(F.col("frontmatter"))) > 0).drop("frontmatter"))
    return infer(durable(sec.slim_sections(s))).select("uniform_resource_id", "uri", "ordinal", "depth", "title", "item_id", "role",
                           "has_declared_map")


def markdown_to_tree(spark: SparkSession, root: str) -> DataFrame:
    """Node rows (sections, paragraphs, lists, code blocks) of every version's
    raw Markdown; see casebook.sources.markdown.markdown_nodes."""
    return md.markdown_nodes(read_table(spark, root, "uniform_resource"))


def metric_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Recorded metrics per name, unit, project and environment."""
    return trk.metric_rollup(read_table(spark, root, "custom_metric"))
