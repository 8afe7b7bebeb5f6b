"""Row numbers within groups that stay balanced when one group is huge.

A window `row_number() over (partition by key order by ...)` sends every row of a
key to one task. When one file is re-ingested far more often than others, its
versions would all land in a single task. `rank_within` instead range-partitions
on (key, order), so a hot key is spread over many partitions, numbers rows
inside each sorted partition, and adds the count of the key's rows in earlier
partitions. The per-(partition, key) summary has at most one row per key plus
one per partition boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.session import durable


def rank_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "rn",
                count_name: str | None = None) -> DataFrame:
    """Add `name` = 1-based position of each row within its `keys` group in
    `order`, which must break all ties. With `count_name`, also add the group size."""
    sorted_ = (df.repartitionByRange(*[F.col(k) for k in keys], *order)
               .sortWithinPartitions(*[F.col(k) for k in keys], *order))
    marked = (sorted_.withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id()))
    # Partition ids and positions must not change between the two uses below.
    marked = durable(marked)
    firsts = marked.groupBy("_pid", *keys).agg(F.min("_idx").alias("_first"),
                                               F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if count_name:
        firsts = firsts.withColumn(count_name, F.sum("_n").over(Window.partitionBy(*keys)))
    # Keys are compared null-safe, so that rows without a key keep their place too.
    names = {k: f"_key{i}" for i, k in enumerate(keys)}
    firsts = firsts.select(F.col("_pid").alias("_part"), *[F.col(k).alias(n) for k, n in names.items()],
                           "_first", "_before", *([count_name] if count_name else []))
    same = F.col("_pid") == F.col("_part")
    for k, n in names.items():
        same &= F.col(k).eqNullSafe(F.col(n))
    out = marked.join(firsts, same).drop("_part", *names.values())
    rank = (F.col("_before") + F.col("_idx") - F.col("_first") + 1)
    return out.withColumn(name, rank).drop("_pid", "_idx", "_first", "_before")
