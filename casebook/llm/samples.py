"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bounded_texts(docs: DataFrame, ids: DataFrame, limit: int, per: str | None = None) -> DataFrame:
    """Rows of `docs` (id, text) for at most `limit` of `ids` (for each value of
    `per`, if given), chosen by a hash of the id, so that a run can be repeated.

    Ids are chosen first: texts that are not chosen never leave their partition,
    and the broadcast holds no more than the chosen ids."""
    if per is None:
        chosen = ids.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(limit)
    else:
        # Twice the share that is needed goes to the ranking, so that a frequent
        # value of `per` brings no more rows to its task than a rare one. The counts
        # have a row for each class of the model, so they fit a broadcast.
        place = F.pmod(F.xxhash64("id"), F.lit(1 << 40))
        counts = ids.groupBy(per).agg(F.count(F.lit(1)).alias("n"))
        few = (ids.select("id", per, place.alias("place")).join(F.broadcast(counts), per)
               .filter(F.col("place") / (1 << 40) < F.lit(2.0 * limit + 100) / F.col("n")))
        turn = F.row_number().over(Window.partitionBy(per).orderBy("place", "id"))
        chosen = few.withColumn("turn", turn).filter(F.col("turn") <= limit).select("id").distinct()
    return docs.filter("text IS NOT NULL").join(F.broadcast(chosen), "id", "left_semi")
