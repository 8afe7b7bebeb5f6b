"""A stored hub of parsed versions that reports read instead of parsing.

Each version is parsed once, in the batch that completes it. Below the hub's folder lie

    versions    a row per version with its classified sections (without their bodies)
    evidence    every version's evidence records
    history     when each state of each case was valid

Sections of current documents, the state of every case at any time and all cycle
reports come from there.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators import evidence as ev
from casebook.operators import sections as sec
from casebook.operators.records import evidence_columns, field
from casebook.session import checkpoint_root
from casebook.streaming.batches import greatest, read_batches, write_batch
from casebook.streaming.versions import complete_versions, version_stream

VERSION = ["uri", "uniform_resource_id", "uniform_resource_transform_id", "file_basename", "last_modified_at", "ingested_at"]


def refresh_hub(spark: SparkSession, hub: str, checkpoint: str, source: DataFrame, history: bool = True) -> None:
    """Take in all parts of versions that `source` (see version_stream) has, and write
    the history anew, unless it is not wanted. A restart resumes after the last
    committed batch; a replay changes nothing."""
    def take_in(done: DataFrame, batch_id: int) -> None:
        done = done.persist(StorageLevel.DISK_ONLY)     # read twice below, but handed out by the state only once
        s = sec.slim_sections(sec.explode_sections(done, roles=sec.role_entries(F.col("frontmatter"))))
        own = [c for c in s.columns if c not in [*VERSION, "frontmatter"]]
        s = s.groupBy("uniform_resource_id").agg(F.collect_list(F.struct(*own)).alias("sections"))
        # A version without sections still replaces the one before it.
        write_batch(done.select(*VERSION).join(s, "uniform_resource_id", "left"), f"{hub}/versions", batch_id)
        done.unpersist()
        parsed = spark.read.parquet(f"{hub}/versions/batch={batch_id}").select(*VERSION, F.inline("sections"))
        extra = ("uniform_resource_transform_id", "last_modified_at", "project_name")
        write_batch(ev.titled_evidence(parsed, extra), f"{hub}/evidence", batch_id)

    (complete_versions(source).writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    if history and (states := stored_states(spark, hub)) is not None:
        # From all stored states, so that a late version also mends the interval before its own.
        ev.state_intervals(states).write.mode("overwrite").parquet(f"{hub}/history")


def _versions(spark: SparkSession, hub: str) -> DataFrame:
    found = read_batches(spark, f"{hub}/versions")
    if found is None:
        raise FileNotFoundError(f"no report hub in {hub}")
    return found


def read_hub(spark: SparkSession, hub: str) -> DataFrame:
    """Classified sections of current documents with the fields of their first
    block and their code blocks, as Corpus.classified_hub gives them."""
    versions = _versions(spark, hub).filter("last_modified_at IS NOT NULL")
    newest = greatest(versions.select("uri", "uniform_resource_id", "last_modified_at", "batch"), ["uri"],
                      ["last_modified_at", "uniform_resource_id", "batch"])
    current = versions.join(newest, ["uniform_resource_id", "batch"], "left_semi")
    return current.select(*[c for c in VERSION if c != "uniform_resource_transform_id"], F.inline("sections"))


def stored_evidence(spark: SparkSession, hub: str) -> DataFrame | None:
    """Evidence records of every version, from the parser output that counts."""
    records = read_batches(spark, f"{hub}/evidence")
    if records is None:
        return None
    again = _versions(spark, hub).groupBy("uniform_resource_id").agg(F.max("batch").alias("_last"), F.count("*").alias("_n"))
    records = records.join(again.filter("_n > 1"), "uniform_resource_id", "left")
    return records.filter("_last IS NULL OR batch = _last").drop("_last", "_n", "batch")


def stored_states(spark: SparkSession, hub: str) -> DataFrame | None:
    """State of every case in every version (see evidence.version_states)."""
    records = stored_evidence(spark, hub)
    return None if records is None else ev.version_states(records)


def read_history(spark: SparkSession, hub: str) -> DataFrame:
    """When each state of each case was valid (see evidence.state_intervals)."""
    return spark.read.parquet(f"{hub}/history")


def stored_times(spark: SparkSession, hub: str) -> DataFrame:
    """Ingestion times of all versions."""
    return _versions(spark, hub).select("ingested_at").distinct()


def hub_rows(sections: DataFrame) -> DataFrame:
    """The hub as a flat table, one row per section and role."""
    return sections.select("uniform_resource_id", "uri", "ordinal", "depth", "title", "role", "item_id", "project_name",
                           field("_f", "requirementid").alias("requirement_id"),
                           field("_f", "execution-type").alias("execution_type"), *evidence_columns("_f"))


def _fresh_hub(spark: SparkSession, root: str) -> str:
    """A hub of the files below `root` in a new folder beside the checkpoints."""
    base = f"{checkpoint_root(spark)}/report_hub/{uuid.uuid4().hex}"
    refresh_hub(spark, f"{base}/hub", f"{base}/checkpoint", version_stream(spark, root))
    return f"{base}/hub"


def refresh_report_hub(spark: SparkSession, root: str) -> DataFrame:
    """Build a hub from the files below `root` and return its rows."""
    return hub_rows(read_hub(spark, _fresh_hub(spark, root)))


def refresh_case_history(spark: SparkSession, root: str) -> DataFrame:
    """Build a hub from the files below `root` and return the history of all cases."""
    return read_history(spark, _fresh_hub(spark, root))
