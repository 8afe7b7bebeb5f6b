"""Automated run results (result.auto.json files) and manual run notes.

Run results are read with an explicit nested schema; files read twice (the
same uniform_resource_id) count once. Durations are measured from timestamps,
and the declared duration text is parsed alongside for comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.fields import strict_date

#: Leading number of a declared duration: "28.64 seconds", "28.6s".
DECLARED_RE = r"^\s*([0-9]+(?:\.[0-9]+)?)"
#: Cycle folder of an evidence path: evidence/<case>/<cycle>/<file>.
CYCLE_RE = r"([^/]+)/[^/]+$"


def seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def distinct_runs(run_result: DataFrame) -> DataFrame:
    """One row per run file; rows sharing a uniform_resource_id are copies."""
    return run_result.dropDuplicates(["uniform_resource_id"])


def ingest_run_results(run_result: DataFrame) -> DataFrame:
    r = distinct_runs(run_result)
    steps = F.coalesce(F.col("steps"), F.array().cast(r.schema["steps"].dataType))
    failed = F.filter(steps, lambda s: F.lower(F.trim(s["status"])) == "failed")
    declared = F.regexp_extract("total_duration", DECLARED_RE, 1)
    return r.select(
        "uniform_resource_id", "uri", "test_case_fii",
        F.regexp_extract("uri", CYCLE_RE, 1).alias("cycle"),
        F.lower(F.trim("status")).alias("status"), "start_time", "end_time",
        seconds_between(F.col("start_time"), F.col("end_time")).alias("duration_s"),
        F.when(declared != "", declared.cast("double")).alias("declared_s"),
        F.size(steps).alias("n_steps"), F.size(failed).alias("failed_steps"),
        F.array_min(F.transform(failed, lambda s: s["step"])).alias("first_failed_step"))


def run_steps(run_result: DataFrame) -> DataFrame:
    r = distinct_runs(run_result).select("uniform_resource_id", "test_case_fii",
                                        F.explode("steps").alias("s"))
    return r.select("uniform_resource_id", "test_case_fii", F.col("s.step").alias("step"),
                    F.col("s.stepname").alias("stepname"),
                    F.lower(F.trim("s.status")).alias("status"),
                    F.col("s.start_time").alias("start_time"), F.col("s.end_time").alias("end_time"),
                    seconds_between(F.col("s.start_time"), F.col("s.end_time")).alias("duration_s"),
                    F.col("s.error_message").alias("error_message"))


#: First `- Status:` line below a `Run Summary` heading.
SUMMARY_RE = r"(?ms)^#{1,6} +Run Summary[ \t]*$.*?^- Status:([^\n]*)"


def run_notes(resource: DataFrame) -> DataFrame:
    """One record per manual run note file (newest version of each uri)."""
    notes = resource.filter(F.col("uri").endswith("/run.auto.md"))
    cols = ["uniform_resource_id", "frontmatter", "content"]
    best = notes.groupBy("uri").agg(F.max_by(F.struct(*cols), F.struct(
        "last_modified_at", "uniform_resource_id")).alias("v")).select("uri", "v.*")
    fm = F.col("frontmatter")
    text = F.replace(F.col("content"), F.lit("\r\n"), F.lit("\n"))
    status = F.regexp_extract(text, SUMMARY_RE, 1)
    env = F.get_json_object(fm, "$.environment")
    return best.select(
        "uri", "uniform_resource_id",
        F.get_json_object(fm, "$.FII").alias("fii"),
        F.get_json_object(fm, "$.test_case_fii").alias("test_case_fii"),
        F.regexp_extract("uri", r"([^/]+)/[^/]+$", 1).alias("cycle"),
        strict_date(F.get_json_object(fm, "$.run_date"), "yyyy-MM-dd").alias("run_date"),
        F.when(env.isNotNull(), F.trim(env)).alias("environment"),
        F.when(text.rlike(SUMMARY_RE), F.lower(F.trim(status))).alias("summary_status"))


#: The same result in plain SQL (DuckDB, tables as views): ingest_run_results.
RUN_RESULTS_SQL = r"""
WITH r AS (SELECT * FROM run_result QUALIFY row_number() OVER (PARTITION BY uniform_resource_id) = 1)
SELECT uniform_resource_id, uri, test_case_fii, regexp_extract(uri, '([^/]+)/[^/]+$', 1) AS cycle,
       lower(trim(status)) AS status, start_time, end_time,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_s,
       CAST(nullif(regexp_extract(total_duration, '^\s*([0-9]+(\.[0-9]+)?)', 1), '') AS DOUBLE) AS declared_s,
       CAST(coalesce(len(steps), 0) AS INTEGER) AS n_steps,
       CAST(coalesce(len(list_filter(steps, lambda s: lower(trim(s.status)) = 'failed')), 0) AS INTEGER) AS failed_steps,
       list_min(list_transform(list_filter(steps, lambda s: lower(trim(s.status)) = 'failed'), lambda s: s.step))
         AS first_failed_step
FROM r
"""

#: The same result in plain SQL (DuckDB): run_steps.
RUN_STEPS_SQL = r"""
WITH r AS (SELECT * FROM run_result QUALIFY row_number() OVER (PARTITION BY uniform_resource_id) = 1),
     s AS (SELECT uniform_resource_id, test_case_fii, unnest(steps) AS st FROM r)
SELECT uniform_resource_id, test_case_fii, st.step AS step, st.stepname AS stepname,
       lower(trim(st.status)) AS status, st.start_time AS start_time, st.end_time AS end_time,
       (epoch_us(st.end_time) - epoch_us(st.start_time)) / 1e6 AS duration_s, st.error_message AS error_message
FROM s
"""
