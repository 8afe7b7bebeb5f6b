"""Incremental ingestion of the issue tap's JSON-lines log.

New log files arrive as Parquet files of (file, line_no, line). Every
micro-batch writes its records partitioned by stream (one table per selected
stream), sets malformed lines aside in a quarantine table, and keeps the batch's
last bookmark and its last record of every issue. Outputs of a batch are written
under that batch's id, so a replayed batch overwrites itself; readers pick the last
bookmark and records of all batches (by file, line_no), so a restart from the
checkpoint ends in the same tables as one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.sources import tap as tp
from casebook.sources.tables import SCHEMAS, table_path
from casebook.streaming.batches import greatest, read_batches, write_batch


def tap_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(SCHEMAS["tap_message"]).option("basePath", root)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(table_path(root, "tap_message") + "*")


def process_tap_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str,
                      streams: list[str] | None = None) -> None:
    m = tp.parse_messages(batch)
    recs = tp.stream_records(m, streams)
    recs.write.mode("overwrite").partitionBy("stream").parquet(f"{out}/records/batch_id={batch_id}")
    tp.malformed_lines(m).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
    write_batch(tp.tap_bookmark(m), f"{out}/bookmark", batch_id)
    write_batch(tp.upsert_issues(tp.issue_rows(recs)), f"{out}/issues", batch_id)


def run_tap_ingest(spark: SparkSession, out: str, checkpoint: str, source: DataFrame,
                   streams: list[str] | None = None) -> None:
    """Drain `source` (a stream of tap_message rows) into the tables under `out`."""
    q = (source.writeStream
         .foreachBatch(lambda b, i: process_tap_batch(spark, b, i, out, streams))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def read_records(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/records").select("file", "line_no", "stream", "record_json")


def read_bookmark(spark: SparkSession, out: str) -> DataFrame | None:
    """The last bookmark of all batches: zero or one row."""
    b = read_batches(spark, f"{out}/bookmark")
    return None if b is None else greatest(b.drop("batch").withColumn("_all", F.lit(0)), ["_all"], ["file", "line_no"]).drop("_all")


def read_issues(spark: SparkSession, out: str) -> DataFrame | None:
    """One row per issue, from its last record in all batches."""
    i = read_batches(spark, f"{out}/issues")
    return None if i is None else tp.upsert_issues(i.drop("batch"))
