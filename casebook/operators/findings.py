"""Findings that need someone's attention: flaky tests, regressions, rewritten
results, defects out of step with results, and breaches of the authoring rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.fields import strict_date
from casebook.operators import records as rec
from casebook.operators.evidence import EVIDENCE_FIELDS, cycle_order
from casebook.operators.ranking import rank_within
from casebook.operators.sections import first_fields
from casebook.session import durable
from casebook.sources.runs import CYCLE_RE, distinct_runs


def flaky_cases(run_result: DataFrame) -> DataFrame:
    """Test cases that both pass and fail within one cycle.

    Runs are numbered across partitions (rank_within), so a case that holds most
    of all runs is not ordered in one task. A failed run's number among all runs
    less its number among failed runs is the same throughout one losing streak."""
    key = ["test_case_fii", "cycle"]
    order = [F.col("start_time").asc(), F.col("uniform_resource_id").asc()]
    failed_steps = F.filter("steps", lambda s: F.lower(F.trim(s["status"])) == "failed")
    first = F.array_min(F.transform(failed_steps, lambda s: F.struct(s["step"], s["error_message"])))
    runs = distinct_runs(run_result).select(
        "test_case_fii", F.regexp_extract("uri", CYCLE_RE, 1).alias("cycle"), "start_time", "uniform_resource_id",
        F.lower(F.trim("status")).alias("status"), first["error_message"].alias("error"))
    runs = runs.filter(F.col("status").isin("passed", "failed"))
    both = runs.groupBy(*key).agg(F.count_distinct("status").alias("n")).filter("n = 2")
    runs = rank_within(runs.join(both, key, "left_semi"), key, order, name="k")
    failed = F.col("status") == "failed"
    before = runs.select(*key, (F.col("k") + 1).alias("k"), F.col("status").alias("before"))
    totals = runs.join(before, [*key, "k"], "left").groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_runs"), F.count_if(failed).alias("n_failed"),
        F.count_if(F.col("status") != F.col("before")).alias("flips"),
        F.max_by("status", "k").alias("last_status"))
    streaks = (rank_within(runs.filter(failed), key, [F.col("k").asc()], name="f")
               .groupBy(*key, (F.col("k") - F.col("f")).alias("streak")).agg(F.count(F.lit(1)).alias("n"))
               .groupBy(*key).agg(F.max("n").alias("longest_failing")))
    errors = (runs.filter(failed & F.col("error").isNotNull()).groupBy(*key, "error").agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*key).agg(F.min_by("error", F.struct(-F.col("n"), "error")).alias("top_error")))
    return totals.join(streaks, key).join(errors, key, "left").select(
        *key, "n_runs", "n_failed", "flips", (F.col("flips") / (F.col("n_runs") - 1)).alias("flip_rate"),
        "longest_failing", "last_status", "top_error")


def cycle_regressions(evidence: DataFrame) -> DataFrame:
    """Failed or reopened evidence whose nearest earlier decided cycle passed.
    Cycles are compared as versions; others than dotted numbers take no part."""
    e = evidence.withColumn("_c", cycle_order(F.col("cycle"))).filter(
        F.col("_c").isNotNull() & F.col("test_case_id").isNotNull() & F.col("status").isin("passed", "failed", "reopen"))
    case = ["uniform_resource_id", "test_case_id"]
    cols = ["uri", "ordinal", "project_name", *EVIDENCE_FIELDS]
    e = e.groupBy(*case, "_c").agg(F.max_by(F.struct(*cols), "ordinal").alias("v")).select(*case, "_c", "v.*")
    # One case of one document: bounded by the document.
    whole = Window.partitionBy(*case)
    past = whole.orderBy("_c")
    passed = F.col("status") == "passed"
    e = e.select("*", F.lag(F.when(passed, F.col("cycle"))).over(past).alias("passed_cycle"),
                 F.max(F.when(passed, F.col("_c"))).over(whole).alias("_last_pass"))
    return e.filter(~passed & F.col("passed_cycle").isNotNull()).select(
        *case, "cycle", "uri", "ordinal", "project_name", "passed_cycle", "cycle_date", "status", "severity",
        "assignee", "issue_id", (F.col("_last_pass") > F.col("_c")).alias("recovered"))


def rewritten_evidence(records_history: DataFrame, versions: DataFrame) -> DataFrame:
    """Results, one per (file, case, cycle), that a later version of the file
    altered or no longer holds. `versions` lists every version of every file."""
    entry = ["uri", "test_case_id", "cycle"]
    state = [c for c in EVIDENCE_FIELDS if c != "cycle"]
    version = ["ingested_at", "last_modified_at", "uniform_resource_id"]
    held = (records_history.filter(F.col("test_case_id").isNotNull() & F.col("cycle").isNotNull())
            .groupBy(*entry, *version).agg(F.max_by(F.struct(*state), "ordinal").alias("state")))
    held = rank_within(held, entry, [F.col(c).asc_nulls_first() for c in version], name="k")
    before = held.select(*entry, (F.col("k") + 1).alias("k"), F.col("state").alias("before"))
    changed = F.col("before").isNotNull() & ~F.col("state").eqNullSafe(F.col("before"))
    found = held.join(before, [*entry, "k"], "left").groupBy(*entry).agg(
        F.count(F.lit(1)).alias("n_versions"), F.count_if(changed).alias("n_changes"),
        F.min_by(F.struct("state.status", "ingested_at"), "k").alias("first"),
        F.max_by(F.struct("state.status", "uniform_resource_id"), "k").alias("last"),
        F.max_by("ingested_at", F.when(changed, F.col("k"))).alias("last_changed_at"))
    newest = versions.groupBy("uri").agg(F.max_by("uniform_resource_id", F.struct(*version)).alias("newest"))
    found = found.join(newest, "uri").withColumn("removed", F.col("last.uniform_resource_id") != F.col("newest"))
    return found.filter("n_changes > 0 OR removed").select(
        *entry, "n_versions", "n_changes", "removed", F.col("first.status").alias("first_status"),
        F.col("last.status").alias("last_status"), F.col("first.ingested_at").alias("first_ingested_at"),
        "last_changed_at")


def reconcile_defects(cases: DataFrame, plan_issues: DataFrame, tracker: DataFrame) -> DataFrame:
    """Cases whose result and open defects disagree, and open defects of unknown
    cases. A tracker issue is open if all its copies are."""
    plan = (plan_issues.filter("status = 'open'").groupBy("test_case_id")
            .agg(F.count_distinct("issue_id").alias("plan_open")))
    still_open = tracker.groupBy("html_url").agg(F.bool_and(F.coalesce(F.col("state") == "open", F.lit(False))).alias("open"))
    tracked = (tracker.join(still_open.filter("open"), "html_url", "left_semi").filter("testcase_id IS NOT NULL")
               .groupBy(F.col("testcase_id").alias("test_case_id")).agg(F.count_distinct("html_url").alias("tracker_open")))
    defects = plan.join(tracked, "test_case_id", "full").select(
        "test_case_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("plan_open", "tracker_open")])
    known = cases.select("uniform_resource_id", "test_case_id", "project_name", "test_case_status")
    j = known.join(defects, "test_case_id", "full").fillna(0, ["plan_open", "tracker_open"])
    any_open, status = F.col("plan_open") + F.col("tracker_open") > 0, F.col("test_case_status")
    finding = (F.when(F.col("uniform_resource_id").isNull(), "unknown_case")
               .when(status.isin("failed", "reopen") & ~any_open, "unreported")
               .when((status == "passed") & any_open, "stale"))
    return j.select("uniform_resource_id", "test_case_id", "project_name", "test_case_status", "plan_open",
                    "tracker_open", finding.alias("finding")).filter("finding IS NOT NULL")


def plan_breaches(classified: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Every breach of the authoring rules in the given documents: rule, section
    and what is wrong there. `known_paths` has the ingested files (column path)."""
    is_evidence = F.col("role") == "evidence"
    # Stored once, as every rule reads it; only the links need section bodies.
    s = durable(classified.select(
        "uniform_resource_id", "uri", "file_basename", "ingested_at", "ordinal", "end_ordinal", "title", "depth", "role",
        "item_id", "project_name", first_fields("body").alias("_f"), F.when(is_evidence, F.col("body")).alias("body")))
    doc, section = ["uniform_resource_id"], ["uniform_resource_id", "ordinal"]
    case, evidence = s.filter("role = 'case'"), s.filter(is_evidence)

    def breach(rows: DataFrame, rule: str, detail: Column) -> DataFrame:
        return rows.select(*section, F.lit(rule).alias("rule"), detail.cast("string").alias("detail"), "uri")

    def missing(rows: DataFrame, *names: str) -> DataFrame:
        absent = F.explode(F.array_compact(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for n in names])))
        return breach(rows.select(*section, "uri", absent.alias("name")), "missing_field", F.col("name"))

    roles = s.groupBy(*section, "uri", "depth").agg(F.count_distinct("role").alias("n")).filter("n > 1")
    shared = case.groupBy("item_id").agg(F.count_distinct(F.struct(*section)).alias("n")).filter("n > 1")
    dates = evidence.select(*section, "uri", F.explode(F.expr(
        "transform(filter(_f, ff -> ff.key = 'cycle-date' AND ff.value IS NOT NULL), ff -> ff.value)")).alias("date"))
    links = rec.evidence_links(evidence, known_paths).filter("NOT exists").join(
        s.select("uniform_resource_id", "uri").distinct(), "uniform_resource_id")
    found = [
        breach(roles, "role_conflict", F.col("depth")),
        breach(s.filter("role IN ('case', 'evidence') AND item_id IS NULL"), "missing_id", F.col("role")),
        breach(case.join(shared, "item_id", "left_semi"), "duplicate_id", F.col("item_id")),
        breach(evidence.filter("item_id IS NOT NULL").join(case.select(*doc, "item_id"), [*doc, "item_id"], "left_anti"),
               "unknown_case", F.col("item_id")),
        breach(rec.evidence_nesting_violations(s), "not_leaf", F.col("first_child_title")),
        missing(rec.case_records(s), "requirement_id"),
        missing(rec.evidence_records(s), "cycle", "status"),
        breach(dates.filter(strict_date(F.col("date")).isNull()), "bad_date", F.col("date")),
        breach(links, "broken_link", F.col("path")),
    ]
    return reduce(DataFrame.unionByName, found).distinct()
