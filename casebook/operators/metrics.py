"""Project metrics, traceability, rollups and listings over the case-status table.

Every metric is one conditional aggregation (no UNION of partial counts), with
division guarded and rounding to two places done on doubles. A project
parameter is optional everywhere: without it, rows for all projects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def _pct(part: Column, total: Column) -> Column:
    return F.round(F.try_divide(part.cast("double") * 100.0, total.cast("double")), 2)


def _project(df: DataFrame, project: str | None, col: str = "project_name") -> DataFrame:
    return df if project is None else df.filter(F.col(col) == project)


def success_rate(status: DataFrame) -> DataFrame:
    s = F.col("test_case_status")
    g = status.groupBy("project_name").agg(_count_if(s == "passed").alias("passed"),
                                           _count_if(s == "failed").alias("failed"),
                                           F.count(F.lit(1)).alias("total"))
    return g.select("project_name", "passed", "failed", "total",
                    _pct(F.col("passed"), F.col("total")).alias("passed_pct"),
                    _pct(F.col("failed"), F.col("total")).alias("failed_pct"))


def decided_percentage(decided: DataFrame) -> DataFrame:
    s = F.col("status")
    g = decided.groupBy("project_name").agg(F.count(F.lit(1)).alias("total"),
                                            _count_if(s == "passed").alias("passed"),
                                            _count_if(s.isin("failed", "reopen")).alias("failed"))
    return g.select("project_name", "total", "passed", "failed",
                    _pct(F.col("passed"), F.col("total")).alias("passed_pct"),
                    _pct(F.col("failed"), F.col("total")).alias("failed_pct"))


def execution_share(cases: DataFrame) -> DataFrame:
    t = F.lower(F.col("execution_type"))
    canon = F.when(t == "automation", "Automation").when(t == "manual", "Manual")
    g = (cases.withColumn("_t", canon).groupBy("project_name")
         .agg(F.count(F.lit(1)).alias("project_total"),
              _count_if(F.col("_t") == "Automation").alias("Automation"),
              _count_if(F.col("_t") == "Manual").alias("Manual")))
    u = g.select("project_name", "project_total", F.explode(F.array(
        F.struct(F.lit("Automation").alias("execution_type"), F.col("Automation").alias("cases")),
        F.struct(F.lit("Manual").alias("execution_type"), F.col("Manual").alias("cases")))).alias("x"))
    u = u.filter(F.col("x.cases") > 0)
    return u.select("project_name", F.col("x.execution_type").alias("execution_type"),
                    F.col("x.cases").alias("cases"), "project_total",
                    _pct(F.col("x.cases"), F.col("project_total")).alias("pct"))


def cycle_summary(evidence: DataFrame) -> DataFrame:
    return (evidence.filter(F.col("cycle").isNotNull())
            .groupBy("cycle", "cycle_date", "project_name").agg(F.count(F.lit(1)).alias("n_evidence")))


def _failure_parts(status: DataFrame) -> DataFrame:
    s = F.col("test_case_status")
    return status.groupBy("project_name").agg(
        F.count_distinct("test_case_id").alias("cases"),
        F.count_distinct(F.when(s.isin("failed", "reopen"), F.col("test_case_id"))).alias("failing"))


def failure_pass_rate(status: DataFrame) -> DataFrame:
    g = _failure_parts(status)
    f = F.coalesce(F.try_divide(F.col("failing").cast("double") * 100.0, F.col("cases").cast("double")),
                   F.lit(0.0))
    return g.select("project_name", "cases", "failing", F.round(f, 2).alias("failure_rate"),
                    F.round(100.0 - f, 2).alias("pass_rate"))


def assignee_rollup(status: DataFrame, project: str | None = None,
                    assignee: str | None = None) -> DataFrame:
    s = _project(status.filter(F.col("latest_assignee").isNotNull()), project)
    if assignee is not None and assignee != "ALL":
        s = s.filter(F.col("latest_assignee") == assignee)
    st = F.col("test_case_status")
    return (s.groupBy("project_name", F.col("latest_assignee").alias("assignee"))
            .agg(F.count(F.lit(1)).alias("total"), _count_if(st == "passed").alias("passed"),
                 _count_if(st == "failed").alias("failed"), _count_if(st == "closed").alias("closed")))


def requirement_traceability(status: DataFrame, project: str | None = None) -> DataFrame:
    st = F.col("test_case_status")
    return (_project(status, project).groupBy("project_name", "requirement_id")
            .agg(F.count(F.lit(1)).alias("total"), _count_if(st == "passed").alias("passed"),
                 _count_if(st == "failed").alias("failed"), _count_if(st == "closed").alias("closed")))


def unassigned_rollup(status: DataFrame) -> DataFrame:
    st = F.col("test_case_status")
    return (status.filter(F.col("latest_assignee").isNull())
            .agg(F.count(F.lit(1)).alias("total"), _count_if(st == "passed").alias("passed"),
                 _count_if(st == "failed").alias("failed"), _count_if(st == "closed").alias("closed")))


def cycle_history(records_history: DataFrame, date_from: str, date_to: str,
                  project: str | None = None) -> DataFrame:
    d = (_project(records_history, project)
         .filter(F.col("cycle_date").between(F.to_date(F.lit(date_from)), F.to_date(F.lit(date_to))))
         .select("project_name", "test_case_id", "cycle", "cycle_date", "status").distinct())
    st = F.col("status")
    return d.groupBy("project_name", "cycle", "cycle_date").agg(
        F.count(F.lit(1)).alias("total"), _count_if(st == "passed").alias("passed"),
        _count_if(st == "failed").alias("failed"), _count_if(st == "reopen").alias("reopen"),
        _count_if(st == "closed").alias("closed"), _count_if(st == "pending").alias("pending"))


def assignee_productivity(latest: DataFrame, project: str | None = None) -> DataFrame:
    return (_project(latest.filter(F.col("assignee").isNotNull()), project)
            .groupBy("project_name", "assignee").agg(F.count(F.lit(1)).alias("n_cases")))


def project_dashboard(status: DataFrame, issues: DataFrame, suites: DataFrame,
                      plans: DataFrame) -> DataFrame:
    """Home-page cards per project, joined null-safely on project name."""
    st = F.col("test_case_status")
    cards = status.groupBy("project_name").agg(
        F.count(F.lit(1)).alias("total_cases"),
        _count_if(st.isin("passed", "pending")).alias("passed_cases"),
        _count_if(st == "failed").alias("failed_cases"),
        _count_if(st.isin("pending", "")).alias("todo_cases"),
        _count_if(F.col("latest_assignee").isNull()).alias("unassigned_cases"),
        F.count_distinct("test_case_id").alias("_cases"),
        F.count_distinct(F.when(st.isin("failed", "reopen"), F.col("test_case_id"))).alias("_failing"))
    f = F.coalesce(F.try_divide(F.col("_failing").cast("double") * 100.0, F.col("_cases").cast("double")),
                   F.lit(0.0))
    cards = cards.withColumn("failure_rate", F.round(f, 2)).withColumn("pass_rate", 100.0 - F.col("failure_rate"))
    defects = issues.groupBy("project_name").agg(_count_if(F.col("status") == "open").alias("open_defects"),
                                                 _count_if(F.col("status") == "closed").alias("closed_defects"))
    ns = suites.groupBy("project_name").agg(F.count(F.lit(1)).alias("suites"))
    np_ = plans.groupBy("project_name").agg(F.count(F.lit(1)).alias("plans"))

    def attach(left: DataFrame, right: DataFrame) -> DataFrame:
        r = right.withColumnRenamed("project_name", "_p")
        j = left.join(r, left["project_name"].eqNullSafe(r["_p"]), "left")
        return j.drop("_p")

    out = attach(attach(attach(cards, defects), ns), np_)
    return out.select("project_name", "total_cases", "passed_cases", "failed_cases", "todo_cases",
                      "unassigned_cases", "failure_rate", "pass_rate",
                      F.coalesce("open_defects", F.lit(0)).alias("open_defects"),
                      F.coalesce("closed_defects", F.lit(0)).alias("closed_defects"),
                      F.coalesce("suites", F.lit(0)).alias("suites"),
                      F.coalesce("plans", F.lit(0)).alias("plans"))


def suite_case_totals(suites: DataFrame, cases_per_doc: DataFrame, membership: DataFrame,
                      project: str | None = None) -> DataFrame:
    per_suite = (membership.filter(F.col("suite_ordinal").isNotNull())
                 .groupBy("uniform_resource_id", F.col("suite_ordinal").alias("ordinal"))
                 .agg(F.count(F.lit(1)).alias("suite_cases")))
    s = _project(suites, project)
    j = s.join(cases_per_doc, "uniform_resource_id", "left").join(per_suite, ["uniform_resource_id", "ordinal"], "left")
    return j.select("uniform_resource_id", "ordinal", "project_name", "suite_id", "title",
                    F.coalesce("doc_cases", F.lit(0)).cast("long").alias("doc_cases"),
                    F.coalesce("suite_cases", F.lit(0)).cast("long").alias("suite_cases"))


def plan_suite_totals(plans: DataFrame, suites: DataFrame, project: str | None = None) -> DataFrame:
    n = suites.groupBy("uniform_resource_id").agg(F.count(F.lit(1)).alias("n_suites"))
    j = _project(plans, project).join(n, "uniform_resource_id", "left")
    return j.select("uniform_resource_id", "ordinal", "project_name", "plan_id", "title",
                    F.coalesce("n_suites", F.lit(0)).cast("long").alias("n_suites"))


STATUS_GROUPS = {
    "all": None,
    "passed": ["passed"],
    "failed": ["failed"],
    "defects": ["failed", "reopen"],
    "todo": ["pending", ""],
    "reopened": ["reopen"],
}


def cases_by_status(status: DataFrame, group: str = "all", project: str | None = None) -> DataFrame:
    s = _project(status, project)
    wanted = STATUS_GROUPS[group]
    if wanted is not None:
        s = s.filter(F.col("test_case_status").isin(*wanted))
    return s.select("uniform_resource_id", "test_case_id", "test_case_title", "project_name",
                    "test_case_status", "latest_cycle", "latest_assignee")


def paged(rows: DataFrame, order: list[str], limit: int, offset: int) -> DataFrame:
    """One page of `rows` in `order` (which must break all ties), with row_no
    (position in the full order) and total_rows.

    Positions come from a range-partitioned sort with per-partition offsets
    (no single-task global window), so deep pages stay distributed."""
    from casebook.operators.ranking import rank_within
    numbered = rank_within(rows.withColumn("_all", F.lit(0)), ["_all"], [F.col(c).asc() for c in order],
                           name="row_no", count_name="total_rows").drop("_all")
    page = numbered.filter((F.col("row_no") > offset) & (F.col("row_no") <= offset + limit))
    return page.withColumn("row_no", F.col("row_no").cast("long")).withColumn(
        "total_rows", F.col("total_rows").cast("long"))


def project_options(projects: DataFrame) -> DataFrame:
    names = (projects.select("project_name").filter(F.col("project_name").isNotNull()
                                                    & (F.trim("project_name") != ""))
             .distinct())
    rows = names.select(F.col("project_name").alias("value"), F.col("project_name").alias("label"),
                        F.lit(False).alias("is_prompt"))
    n = names.agg(F.count(F.lit(1)).alias("n"))
    prompt = n.filter(F.col("n") >= 2).select(F.lit(None).cast("string").alias("value"),
                                              F.lit("Select a project").alias("label"),
                                              F.lit(True).alias("is_prompt"))
    return prompt.unionByName(rows)


def assignee_options(status: DataFrame, project: str | None = None) -> DataFrame:
    from casebook.operators.ranking import rank_within
    names = (_project(status, project).select(F.col("latest_assignee").alias("value"))
             .filter(F.col("value").isNotNull()).distinct())
    numbered = rank_within(names.withColumn("_all", F.lit(0)), ["_all"], [F.col("value").asc()],
                           name="sort_no").drop("_all")
    all_row = status.sparkSession.range(1).select(F.lit("ALL").alias("value"), F.lit(0).alias("sort_no"))
    return all_row.unionByName(numbered.select("value", F.col("sort_no").cast("int")))


def default_project(options: DataFrame, requested: str | None) -> DataFrame:
    names = options.filter(~F.col("is_prompt"))
    agg = names.agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("only"))
    return agg.select(F.when(F.col("n") == 1, F.col("only")).otherwise(F.lit(requested).cast("string"))
                      .alias("project"))


def run_duration_quantiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile run duration per case; the count
    and maximum are exact. percentile_approx is a mergeable sketch, so a case
    holding a large share of all runs is aggregated map-side."""
    r = runs.filter(F.col("end_time").isNotNull()).dropDuplicates(["uniform_resource_id"])
    d = (F.unix_micros(F.col("end_time")) - F.unix_micros(F.col("start_time"))) / 1e6
    r = r.select("test_case_fii", d.alias("d"))
    return r.groupBy("test_case_fii").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.percentile_approx("d", 0.5, accuracy).alias("p50_s"),
        F.percentile_approx("d", 0.95, accuracy).alias("p95_s"),
        F.max("d").alias("max_s"))


def requirement_evidence_matrix(cases: DataFrame, latest: DataFrame, runs: DataFrame) -> DataFrame:
    """Requirement -> case -> latest evidence -> automated runs of that cycle,
    with has_evidence, n_runs and status agreement showing the gaps."""
    c = cases.filter(F.col("test_case_id").isNotNull())
    e = latest.select("uniform_resource_id", "test_case_id", F.col("cycle").alias("latest_cycle"),
                      F.col("status").alias("evidence_status"), F.lit(True).alias("has_evidence"))
    r = (runs.dropDuplicates(["uniform_resource_id"])
         .select(F.col("test_case_fii").alias("test_case_id"),
                 F.regexp_extract("uri", r"([^/]+)/[^/]+$", 1).alias("latest_cycle"),
                 F.lower(F.trim("status")).alias("s"), "start_time", "uniform_resource_id"))
    rg = r.groupBy("test_case_id", "latest_cycle").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.max_by("s", F.struct("start_time", "uniform_resource_id")).alias("last_run_status"))
    ce = c.join(e, ["uniform_resource_id", "test_case_id"], "left")
    j = ce.join(rg, ["test_case_id", "latest_cycle"], "left")
    return j.select("uniform_resource_id", "ordinal", "project_name", "requirement_id", "test_case_id",
                    F.coalesce("has_evidence", F.lit(False)).alias("has_evidence"), "latest_cycle",
                    "evidence_status", F.coalesce("n_runs", F.lit(0)).cast("long").alias("n_runs"),
                    "last_run_status",
                    (F.col("evidence_status") == F.col("last_run_status")).alias("status_agrees"))
