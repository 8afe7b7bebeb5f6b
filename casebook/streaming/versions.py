"""Versions whose parts arrive as three streams in any order.

A file version is complete when its resource row, its parser output and its path row
are there. The parts that came so far wait in the stream's state, by version, and each
version is handed out once, in the batch that completes it; its text is forgotten then.
If several parser outputs of a version arrive, the one with the smallest id counts; one
that comes late hands the version out again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from casebook.functions.tree import cleaned_json
from casebook.sources.tables import SCHEMAS, table_path

_PARTS = ("resource", "file_basename", "transform_id", "content")
_STATE = ", ".join(f"{name} string" for name in _PARTS)
#: Times travel as microseconds: a data frame in a task would round them.
_RESOURCE = "uri string, last_modified_at long, ingested_at long, frontmatter string"


def version_parts(resource: DataFrame, transform: DataFrame, path: DataFrame) -> DataFrame:
    """Rows of the three tables in one form: version id and the part that the row brings."""
    def rows(df: DataFrame, **part) -> DataFrame:
        return df.select("uniform_resource_id", *[part.get(n, F.lit(None)).cast("string").alias(n) for n in _PARTS])

    whole = F.to_json(F.struct("uri", F.unix_micros("last_modified_at").alias("last_modified_at"),
                               F.unix_micros("created_at").alias("ingested_at"), "frontmatter"))
    return (rows(resource, resource=whole)
            .unionByName(rows(transform, transform_id=F.col("uniform_resource_transform_id"), content=F.col("content")))
            .unionByName(rows(path, file_basename=F.col("file_basename"))))


def version_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parts of versions as files of the three tables arrive below `root`."""
    def arriving(name: str) -> DataFrame:
        r = spark.readStream.schema(SCHEMAS[name]).option("basePath", root)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.parquet(table_path(root, name) + "*")

    return version_parts(*[arriving(n) for n in ("uniform_resource", "uniform_resource_transform", "fs_path_entry")])


def _take_in(key: tuple[str], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    resource, name, transform, content = state.get if state.exists else (None,) * 4
    for part in parts:
        resource = max(filter(None, [resource, *part["resource"]]), default=None)
        name = max(filter(None, [name, *part["file_basename"]]), default=None)
        for number, text in zip(part["transform_id"], part["content"], strict=True):
            if number is not None and (transform is None or number < transform):
                transform, content = number, text
    if resource and name and content is not None:
        yield pd.DataFrame([(*key, resource, name, transform, content)], columns=["uniform_resource_id", *_PARTS])
        content = None
    state.update((resource, name, transform, content))


def complete_versions(parts: DataFrame) -> DataFrame:
    """The stream of versions that become complete, with their parser output."""
    done = parts.groupBy("uniform_resource_id").applyInPandasWithState(
        _take_in, f"uniform_resource_id string, {_STATE}", _STATE, "append", GroupStateTimeout.NoTimeout)
    r = F.from_json("resource", _RESOURCE)
    return done.select("uniform_resource_id", r["uri"].alias("uri"), F.timestamp_micros(r["last_modified_at"]).alias("last_modified_at"),
                       F.timestamp_micros(r["ingested_at"]).alias("ingested_at"), r["frontmatter"].alias("frontmatter"), "file_basename",
                       F.col("transform_id").alias("uniform_resource_transform_id"), cleaned_json(F.col("content")).alias("cleaned_json"))
