"""Latest evidence per (file, case) kept current as versions arrive as a stream.

Versions are taken into a report hub, which parses each of them once. A second stream
reads the hub's new evidence and keeps the winner of every case in its state. The
winner is decided by content, not arrival: greatest cycle (as text), then the version's
last_modified_at, then its id, then the later section. The pick is associative, so
the stream ends in the same table as the batch form.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators import documents as docs
from casebook.operators import sections as sec
from casebook.operators.evidence import titled_evidence
from casebook.session import checkpoint_root
from casebook.sources.tables import read_table
from casebook.streaming.batches import greatest, read_batches, write_batch
from casebook.streaming.report_hub import refresh_hub
from casebook.streaming.versions import version_stream

KEYS = ["uri", "test_case_id"]
ORDER = ["latest_cycle", "last_modified_at", "uniform_resource_id", "ordinal"]
COLUMNS = ["uri", "test_case_id", "uniform_resource_id", "test_case_title", "project_name", "latest_cycle",
           "test_case_status", "severity", "latest_assignee"]


def status_candidates(evidence: DataFrame) -> DataFrame:
    """Evidence records of any versions as candidates for the latest state of their case."""
    return evidence.filter("last_modified_at IS NOT NULL AND test_case_id IS NOT NULL").select(
        "uri", "test_case_id", "uniform_resource_id", "test_case_title", "project_name", F.col("cycle").alias("latest_cycle"),
        F.col("status").alias("test_case_status"), "severity", F.col("assignee").alias("latest_assignee"), "last_modified_at", "ordinal")


def batch_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Candidates of all complete versions below `root`."""
    resource, transform, path = (read_table(spark, root, n) for n in ("uniform_resource", "uniform_resource_transform", "fs_path_entry"))
    versions = docs.with_cleaned_json(docs.versions(resource, transform, path, ranked=False), transform)
    sections = sec.explode_sections(versions, roles=sec.role_entries(F.col("frontmatter")))
    return status_candidates(titled_evidence(sections, ("last_modified_at", "project_name")))


def case_status_batch(spark: SparkSession, root: str) -> DataFrame:
    """The same table computed in one pass over all versions."""
    return greatest(batch_candidates(spark, root), KEYS, ORDER).select(*COLUMNS)


def run_incremental_case_status(spark: SparkSession, root: str, state_path: str, checkpoint: str,
                                source: DataFrame | None = None) -> DataFrame:
    """Process all versions available under `root` (or in the given `source`, see
    version_stream) and return the status table kept at `state_path`. A restart with the
    same checkpoint resumes after the last committed batch; a replay changes nothing."""
    hub, status = f"{state_path}/hub", f"{state_path}/status"
    refresh_hub(spark, hub, f"{checkpoint}/versions", version_stream(spark, root) if source is None else source, history=False)
    stored = read_batches(spark, f"{hub}/evidence")
    if stored is not None:
        arriving = spark.readStream.schema(stored.schema).parquet(f"{hub}/evidence")
        (greatest(status_candidates(arriving), KEYS, ORDER).writeStream.outputMode("update")
         .foreachBatch(lambda changed, batch_id: write_batch(changed, status, batch_id))
         .option("checkpointLocation", f"{checkpoint}/status").trigger(availableNow=True).start().awaitTermination())
    changes = read_batches(spark, status)
    if changes is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in COLUMNS))
    return greatest(changes, KEYS, ["batch"]).select(*COLUMNS)


def incremental_case_status(spark: SparkSession, root: str) -> DataFrame:
    """Run the streams over the versions under `root` into a fresh folder below the
    shared checkpoint folder and return the status table."""
    base = f"{checkpoint_root(spark)}/incremental_case_status/{uuid.uuid4().hex}"
    return run_incremental_case_status(spark, root, f"{base}/state", f"{base}/checkpoint")
