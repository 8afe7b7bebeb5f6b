"""Explicit schemas and readers for the input tables.

Every reader applies an explicit schema so that a drifting or partly written
source fails loudly instead of being inferred differently from run to run, and
so that Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STEP = T.StructType([
    T.StructField("step", T.IntegerType()),
    T.StructField("stepname", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("error_message", T.StringType()),
])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


S, TS, L, D = T.StringType(), T.TimestampType(), T.LongType(), T.DoubleType()

SCHEMAS: dict[str, T.StructType] = {
    # one row per ingested file version
    "uniform_resource": _schema(
        ("uniform_resource_id", S), ("uri", S), ("created_at", TS), ("last_modified_at", TS),
        ("frontmatter", S), ("content", S), ("size_bytes", L)),
    # parser output (JSON section tree) per ingested version
    "uniform_resource_transform": _schema(
        ("uniform_resource_transform_id", S), ("uniform_resource_id", S), ("content", S),
        ("created_at", TS)),
    "fs_path_entry": _schema(
        ("uniform_resource_id", S), ("file_basename", S), ("file_extension", S),
        ("file_path_abs", S)),
    # automated run results (result.auto.json files)
    "run_result": _schema(
        ("uniform_resource_id", S), ("uri", S), ("test_case_fii", S), ("title", S), ("status", S),
        ("start_time", TS), ("end_time", TS), ("total_duration", S), ("steps", T.ArrayType(STEP))),
    # raw JSON-lines log of the issue tap
    "tap_message": _schema(("file", S), ("line_no", L), ("line", S)),
    "github_issues": _schema(
        ("number", L), ("assignee", S), ("title", S), ("body", S), ("html_url", S),
        ("author_association", S), ("created_at", S), ("state", S), ("user", S)),
    "github_issue": _schema(
        ("issue_id", S), ("repo_name", S), ("issue_number", L), ("title", S), ("state", S),
        ("created_at", TS), ("updated_at", TS), ("author", S), ("labels", S), ("body", S)),
    "issue_batch": _schema(
        ("issue_id", S), ("repo_name", S), ("issue_number", L), ("title", S), ("state", S),
        ("created_at", TS), ("updated_at", TS), ("author", S), ("labels", S), ("body", S)),
    "custom_project": _schema(
        ("project_id", S), ("project_name", S), ("description", S), ("status", S),
        ("created_at", TS), ("owner", S)),
    "custom_metric": _schema(
        ("metric_id", S), ("metric_name", S), ("metric_value", D), ("metric_unit", S),
        ("recorded_at", TS), ("tags", S)),
}


def table_path(root: str, name: str) -> str:
    """Location of table `name` below `root`: `<root>/<name>.parquet`."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder `path` (in any Hadoop file system)."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """Whether table `name` exists below `root`."""
    return path_exists(spark, table_path(root, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])
