"""Result tables of streams: one folder `batch=<id>` for each micro-batch.

What a stream remembers between batches lies in Structured Streaming's own state
store. A table only takes in what each batch found; a replayed batch replaces its own
folder, so every batch counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.sources.tables import path_exists


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")


def read_batches(spark: SparkSession, table: str) -> DataFrame | None:
    """Rows of all batches with the column `batch`; None before the first one."""
    return spark.read.parquet(table) if path_exists(spark, table) else None


def greatest(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one with the greatest `order` columns. The pick combines
    map-side and does not depend on how rows are split into batches."""
    cols = [c for c in rows.columns if c not in keys]
    g = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_v"))
    return g.select(*keys, *[F.col("_v")[c].alias(c) for c in cols])
