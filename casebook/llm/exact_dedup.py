"""Exact duplicates by a tree merge of sorted digest runs.

Each input partition is one run: its distinct text digests with the best document
of each. In every round, groups of neighbouring runs are merged (Spark sorts them
by digest and aggregates equal neighbours), and a digest keeps its best document
and its count. A text with millions of copies is thus one row per run after the
first step, and no task ever meets more than `fan_in` rows of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.session import durable

#: White space that does not tell texts apart: blank, tab, line feed, vertical
#: tab, form feed, carriage return.
IGNORED = " \t\n\v\f\r"


def exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None,
                     fan_in: int = 16) -> DataFrame:
    """Find texts that are equal without white space and choose one of each.

    One row per input row: doc_id, keep_id (the document that stays: the longest
    original text, then the smallest id), group_size, kept and text_sha256 of the
    text without white space. Null counts as an empty text; empty texts form one
    group. A null id never stays while another id has an equally long text. Of rows
    that repeat both id and length, one is kept. An empty table gives none.

    `row_col` names a column with a different number for every row, which is then
    returned as `row` and decides between equal ids by the smaller number."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = text
    for c in IGNORED:
        bare = F.replace(bare, F.lit(c), F.lit(""))
    # `checked` is a second, independent digest: runs only merge where both agree.
    digests = durable(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.length(text).alias("n"),
        F.unhex(F.sha2(bare, 256)).alias("digest"), F.xxhash64(bare).alias("checked"),
        F.spark_partition_id().alias("run"),
        (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row")))
    key = ["digest", "checked"]
    # The complement turns "smallest id" into "greatest", so one maximum decides.
    first = F.struct("n", F.bitwise_not("doc_id").alias("id"), F.bitwise_not("row").alias("row"))
    runs = digests.groupBy("run", *key).agg(F.max(first).alias("best"), F.count(F.lit(1)).alias("copies"))
    merged, width = runs, (digests.agg(F.max("run")).first()[0] or 0) + 1
    while width > 1:
        merged = (merged.withColumn("run", F.floor(F.col("run") / fan_in)).groupBy("run", *key)
                  .agg(F.max("best").alias("best"), F.sum("copies").alias("copies")))
        width = -(-width // fan_in)
    groups = merged.select(*key, F.bitwise_not("best.id").alias("keep_id"), F.bitwise_not("best.row").alias("keep_row"),
                           F.col("copies").alias("group_size"))
    # The decision goes back through the runs, so rows of a frequent text are
    # joined run by run and not in one task.
    decided = runs.select("run", *key).join(groups, key)
    return digests.join(decided, ["run", *key]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), *(["row"] if row_col else []))
