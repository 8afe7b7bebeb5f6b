"""Batch jobs that write tables: full rebuild of the hub tables, run-result
ingestion, issue detail, issue-batch merge and Markdown ingestion.

Jobs take an input root and an output folder (a shared location on a cluster).
Each writes complete tables or appends only rows that are new, so a job that
is run again, or re-run after a lost executor, leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators import documents as docs
from casebook.operators import evidence as ev
from casebook.operators import issues as iss
from casebook.operators import metadata as meta
from casebook.operators import records as rec
from casebook.operators import run_evidence as runev
from casebook.operators import sections as sec
from casebook.operators import tracking as trk
from casebook.plans.corpus import Corpus
from casebook.sources import markdown as md
from casebook.sources import runs as rr
from casebook.sources.tables import path_exists, read_table


def _append_new(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Append the `rows` whose key the table at `path` does not have; returns the table."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select(key), key, "left_anti")
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def rebuild_hub_tables(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Full rebuild in dependency order.

    1. transforms that are not valid JSON after unwrapping -> quarantine (ids);
    2. classified sections of the newest version of every file (versions with
       a null last_modified_at never qualify) -> `classified_sections`,
       written once so that the documents are parsed once;
    3. from that table: evidence records, embedded issues, case status."""
    c = Corpus(spark, root)
    paths = {name: f"{out}/{name}" for name in
             ["quarantine_transforms", "classified_sections", "evidence", "embedded_issues", "case_status"]}
    cc = docs.clean_content(c.transform)
    (cc.filter(~F.col("is_valid")).select("uniform_resource_transform_id", "uniform_resource_id")
     .write.mode("overwrite").parquet(paths["quarantine_transforms"]))
    c.classified().write.mode("overwrite").parquet(paths["classified_sections"])
    hub = spark.read.parquet(paths["classified_sections"])
    rec.evidence_records(hub).write.mode("overwrite").parquet(paths["evidence"])
    iss.embedded_issues(hub).write.mode("overwrite").parquet(paths["embedded_issues"])
    ev.case_status(hub).write.mode("overwrite").parquet(paths["case_status"])
    return paths


def ingest_runs(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Merge run result files into the `runs` and `run_steps` tables by run id;
    files already ingested (or read twice) add no rows."""
    raw = read_table(spark, root, "run_result")
    return (_append_new(rr.ingest_run_results(raw), f"{out}/runs", "uniform_resource_id"),
            _append_new(rr.run_steps(raw), f"{out}/run_steps", "uniform_resource_id"))


def write_section_metadata(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Metadata of all sections, and the blocks set aside because they are not valid."""
    clean = docs.clean_content(read_table(spark, root, "uniform_resource_transform")).filter("is_valid")
    entries = meta.metadata_entries(sec.explode_sections(clean.select("uniform_resource_transform_id", "cleaned_json")))
    entries.write.mode("overwrite").parquet(f"{out}/metadata_entries")
    stored = spark.read.parquet(f"{out}/metadata_entries")
    return meta.valid_values(stored), meta.invalid_blocks(stored)


def write_run_evidence(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame]:
    """The evidence that current plans lack for automated runs, and each plan that it
    changes, written whole with the new sections. Once the changed plans are ingested,
    another run adds nothing."""
    from casebook.plans.queries import record_run_evidence
    record_run_evidence(spark, root).write.mode("overwrite").parquet(f"{out}/run_evidence")
    missing = spark.read.parquet(f"{out}/run_evidence")
    runev.extended_plans(read_table(spark, root, "uniform_resource"), missing).write.mode("overwrite").parquet(f"{out}/extended_plans")
    return missing, spark.read.parquet(f"{out}/extended_plans")


def write_issue_detail(spark: SparkSession, root: str, out: str) -> DataFrame:
    from casebook.plans.queries import load_issue_detail
    load_issue_detail(spark, root).write.mode("overwrite").parquet(f"{out}/issue_detail")
    return spark.read.parquet(f"{out}/issue_detail")


def merge_issue_batch(spark: SparkSession, root: str, out: str, as_of: str,
                      batch: DataFrame | None = None) -> DataFrame:
    """Insert the batch's new issues into the tracking table kept under `out`
    (initially github_issue); the batch's rejected rows replace the quarantine table,
    with the rule they break. Merging the same batch again adds nothing."""
    path = f"{out}/github_issue"
    if not path_exists(spark, path):
        read_table(spark, root, "github_issue").write.parquet(path)
    target = spark.read.parquet(path)
    batch = batch if batch is not None else read_table(spark, root, "issue_batch")
    ok, rejected = trk.split_issue_batch(target, batch)
    rejected.write.mode("overwrite").parquet(f"{out}/issue_quarantine")
    trk.apply_issue_defaults(ok, as_of).select(*target.columns).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def ingest_markdown(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Section rows of every version, partitioned by ingestion date, and the
    report of files whose fences never close."""
    resource = read_table(spark, root, "uniform_resource")
    md.write_markdown_sections(md.markdown_sections(resource).drop("unclosed_fence_line"),
                               f"{out}/markdown_sections")
    md.unclosed_fences(resource).write.mode("overwrite").parquet(f"{out}/unclosed_fences")
    return spark.read.parquet(f"{out}/markdown_sections"), spark.read.parquet(f"{out}/unclosed_fences")
