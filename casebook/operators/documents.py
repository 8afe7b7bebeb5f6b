"""Ingested versions: joins of the raw tables, cleaning, version ranks, snapshots.

Every ingestion of a file is a new `uniform_resource` row (a version). Current
state reads the newest version of each file; history reads all of them.
Version choices use aggregations (`max_by`, `min`) that combine map-side, so a
file re-ingested far more often than the others does not overload one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.tree import cleaned_json, is_valid_json
from casebook.operators.ranking import rank_within


def resource_documents(resource: DataFrame, transform: DataFrame, path: DataFrame) -> DataFrame:
    """Versions joined to their parser output and file name; versions without a
    modification time, a transform or a path row drop out. One row per
    (version, transform)."""
    r = (resource.filter(F.col("last_modified_at").isNotNull())
         .select("uniform_resource_id", "uri", "last_modified_at",
                 F.col("created_at").alias("ingested_at")))
    t = transform.select("uniform_resource_transform_id", "uniform_resource_id", "content")
    p = path.select("uniform_resource_id", "file_basename")
    return (r.join(t, "uniform_resource_id").join(p, "uniform_resource_id")
            .select("uniform_resource_id", "uniform_resource_transform_id", "uri", "file_basename",
                    "last_modified_at", "ingested_at", "content"))


def clean_content(transform: DataFrame) -> DataFrame:
    """Unwrapped JSON text of every transform, whether it parses, and how many
    `section` objects it holds."""
    cj = cleaned_json(F.col("content"))
    valid = is_valid_json(F.col("cleaned_json"))
    # A raw (unescaped) quote is always structural in valid JSON, so a key named
    # section is `"section"` after `{` or `,` and before `:`.
    count = F.regexp_count(F.col("cleaned_json"), F.lit(r'[{,]\s*"section"\s*:'))
    return (transform.select("uniform_resource_transform_id", "uniform_resource_id",
                             cj.alias("cleaned_json"))
            .withColumn("is_valid", valid)
            .withColumn("n_sections", F.when(F.col("is_valid"), count.cast("int"))))


def _first_transform(transform: DataFrame) -> DataFrame:
    return (transform.groupBy("uniform_resource_id")
            .agg(F.min("uniform_resource_transform_id").alias("uniform_resource_transform_id")))


def versions(resource: DataFrame, transform: DataFrame, path: DataFrame, ranked: bool = True) -> DataFrame:
    """Every version with a transform and a path row, ranked within its uri:
    rn 1 is the newest by last_modified_at (nulls last), then id. Carries the
    front matter and file name for later steps. With ranked=False, rn and
    n_versions are NULL and no ranking job runs (for reports that do not show them)."""
    v = (resource.select("uniform_resource_id", "uri", "last_modified_at",
                         F.col("created_at").alias("ingested_at"), "frontmatter")
         .join(_first_transform(transform), "uniform_resource_id")
         .join(path.select("uniform_resource_id", "file_basename"), "uniform_resource_id"))
    if not ranked:
        return (v.withColumn("rn", F.lit(None).cast("int"))
                .withColumn("n_versions", F.lit(None).cast("int")))
    ranked_ = rank_within(v, ["uri"], [F.col("last_modified_at").desc_nulls_last(),
                                       F.col("uniform_resource_id").desc()],
                          name="rn", count_name="n_versions")
    return ranked_.withColumns({c: F.col(c).cast("int") for c in ("rn", "n_versions")})


def version_history(resource: DataFrame, transform: DataFrame, path: DataFrame) -> DataFrame:
    return versions(resource, transform, path).select(
        "uri", "uniform_resource_id", "uniform_resource_transform_id", "last_modified_at",
        "ingested_at", "rn", "n_versions")


def snapshot_versions(resource: DataFrame, transform: DataFrame, path: DataFrame) -> DataFrame:
    """The newest version of every uri among versions with a modification time,
    a transform and a path row (greatest last_modified_at, then id), with its
    smallest transform id. Metadata only; content is joined afterwards."""
    cand = (resource.filter(F.col("last_modified_at").isNotNull())
            .select("uniform_resource_id", "uri", "last_modified_at",
                    F.col("created_at").alias("ingested_at"), "frontmatter")
            .join(_first_transform(transform), "uniform_resource_id")
            .join(path.select("uniform_resource_id", "file_basename"), "uniform_resource_id"))
    cols = [c for c in cand.columns if c != "uri"]
    best = cand.groupBy("uri").agg(F.max_by(F.struct(*cols),
                                            F.struct("last_modified_at", "uniform_resource_id"))
                                   .alias("v"))
    return best.select("uri", *[F.col("v")[c].alias(c) for c in cols])


def with_cleaned_json(meta: DataFrame, transform: DataFrame,
                      read: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Attach the cleaned JSON of the chosen transform to version metadata. `read` may
    replace the JSON by what a report needs of it, so that the join moves only that."""
    t = transform.select("uniform_resource_transform_id", cleaned_json(F.col("content"))
                         .alias("cleaned_json"))
    if read is not None:
        t = read(t)
    # Documents are never broadcast: a shuffle join keeps the content side
    # spread over many tasks for the parse that follows.
    return meta.join(t.hint("merge"), "uniform_resource_transform_id")


def latest_snapshot(resource: DataFrame, transform: DataFrame, path: DataFrame) -> DataFrame:
    snap = with_cleaned_json(snapshot_versions(resource, transform, path), transform)
    return snap.select("uri", "uniform_resource_id", "uniform_resource_transform_id",
                       "file_basename", "last_modified_at", "ingested_at", "cleaned_json")


def ingestion_times(resource: DataFrame, transform: DataFrame, path: DataFrame) -> DataFrame:
    """Distinct ingestion times of versions that have a transform and a path
    row, with the number of versions ingested at each: the as-of time grid."""
    v = (resource.select("uniform_resource_id", F.col("created_at").alias("ingested_at"))
         .join(transform.select("uniform_resource_id").distinct(), "uniform_resource_id", "left_semi")
         .join(path.select("uniform_resource_id"), "uniform_resource_id", "left_semi"))
    return v.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("n_versions"))


#: The same result in plain SQL (DuckDB, tables as views): resource_documents.
RESOURCE_DOCUMENTS_SQL = """
SELECT r.uniform_resource_id, t.uniform_resource_transform_id, r.uri, p.file_basename, r.last_modified_at,
       r.created_at AS ingested_at, t.content
FROM uniform_resource r JOIN uniform_resource_transform t USING (uniform_resource_id)
JOIN fs_path_entry p USING (uniform_resource_id)
WHERE r.last_modified_at IS NOT NULL
"""

#: The same result in plain SQL (DuckDB): version_history.
VERSION_HISTORY_SQL = """
WITH v AS (
  SELECT r.uri, r.uniform_resource_id, min(t.uniform_resource_transform_id) AS uniform_resource_transform_id,
         r.last_modified_at, r.created_at AS ingested_at
  FROM uniform_resource r JOIN uniform_resource_transform t USING (uniform_resource_id)
  JOIN fs_path_entry p USING (uniform_resource_id)
  GROUP BY r.uri, r.uniform_resource_id, r.last_modified_at, r.created_at)
SELECT *, CAST(row_number() OVER (PARTITION BY uri ORDER BY last_modified_at DESC NULLS LAST,
                                  uniform_resource_id DESC) AS INTEGER) AS rn,
       CAST(count(*) OVER (PARTITION BY uri) AS INTEGER) AS n_versions
FROM v
"""

#: The same result in plain SQL (DuckDB): latest_snapshot.
LATEST_SNAPSHOT_SQL = r"""
WITH c AS (
  SELECT r.uri, r.uniform_resource_id, min(t.uniform_resource_transform_id) AS uniform_resource_transform_id,
         p.file_basename, r.last_modified_at, r.created_at AS ingested_at
  FROM uniform_resource r JOIN uniform_resource_transform t USING (uniform_resource_id)
  JOIN fs_path_entry p USING (uniform_resource_id)
  WHERE r.last_modified_at IS NOT NULL
  GROUP BY r.uri, r.uniform_resource_id, p.file_basename, r.last_modified_at, r.created_at
  QUALIFY row_number() OVER (PARTITION BY r.uri ORDER BY r.last_modified_at DESC, r.uniform_resource_id DESC) = 1)
SELECT c.*, replace(CASE WHEN length(t.content) >= 2 THEN t.content[2:length(t.content) - 1] ELSE '' END,
                    '\x22', '"') AS cleaned_json
FROM c JOIN uniform_resource_transform t USING (uniform_resource_transform_id)
"""

#: The same result in plain SQL (DuckDB): ingestion_times.
INGESTION_TIMES_SQL = """
SELECT r.created_at AS ingested_at, count(*) AS n_versions
FROM uniform_resource r
WHERE r.uniform_resource_id IN (SELECT uniform_resource_id FROM uniform_resource_transform)
  AND r.uniform_resource_id IN (SELECT uniform_resource_id FROM fs_path_entry)
GROUP BY r.created_at
"""
