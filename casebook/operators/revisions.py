"""What each version of a plan changed in its test cases."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.operators.evidence import ingestion_order
from casebook.operators.ranking import rank_within
from casebook.operators.records import case_master_columns, field, first_fields
from casebook.session import stored


def common_steps(old: list, new: list) -> int:
    """Length of the longest common subsequence. Each bit of `rest` stands for a step of
    `old` that the best match so far leaves out."""
    places: dict = {}
    for i, step in enumerate(old):
        places[step] = places.get(step, 0) | 1 << i
    whole = rest = (1 << len(old)) - 1
    for step in new:
        hit = rest & places.get(step, 0)
        rest = (rest + hit | rest - hit) & whole
    return len(old) - rest.bit_count()


def _common(old: pa.Array, new: pa.Array) -> pa.Array:
    return pa.array((common_steps(a, b) for a, b in zip(old.to_pylist(), new.to_pylist(), strict=True)), pa.int32())


def version_cases(classified: DataFrame) -> DataFrame:
    """Title, requirement and steps of each version's cases; of a repeated id the first
    section counts."""
    c = classified.filter("role = 'case' AND item_id IS NOT NULL").withColumn("_f", first_fields("body"))
    c = c.select("uniform_resource_id", F.col("item_id").alias("test_case_id"), "ordinal", F.trim("title").alias("title"),
                 field("_f", "requirementid").alias("requirement_id"), *case_master_columns("body"))
    case = F.struct("title", "requirement_id", F.coalesce("steps", F.array().cast("array<string>")).alias("steps"))
    return c.groupBy("uniform_resource_id", "test_case_id").agg(F.min_by(case, "ordinal").alias("c"))


def plan_changes(versions: DataFrame, cases: DataFrame) -> DataFrame:
    """One row for every case that a version adds, removes or edits (title, requirement or
    steps), against the version of its file right before.

    `versions` are the versions to compare, `cases` comes from version_cases. Steps count
    as removed or added where they are not in the longest common subsequence, so a
    reworded step counts in both."""
    cases = stored(cases)       # read as the new and as the old state
    ranked = rank_within(versions.select("uri", "uniform_resource_id", "ingested_at", "last_modified_at"), ["uri"], ingestion_order(), name="k")
    before = ranked.select(F.col("uniform_resource_id").alias("_before"), "uri", (F.col("k") + 1).alias("k"))
    after = ranked.join(before, ["uri", "k"]).select("uniform_resource_id", "_before")
    old = cases.select(F.col("uniform_resource_id").alias("_before"), "test_case_id", F.col("c").alias("o")).join(after, "_before").drop("_before")
    both = cases.join(old, ["uniform_resource_id", "test_case_id"], "full").filter("NOT c <=> o")
    none = F.array().cast("array<string>")
    steps = lambda side: F.coalesce(F.col(side)["steps"], none)
    both = both.withColumn("_kept", F.arrow_udf(_common, "int")(steps("o"), steps("c")))
    change = F.when(F.isnull("o"), "added").when(F.isnull("c"), "removed").otherwise("edited")
    return both.join(ranked.select("uniform_resource_id", "uri", "ingested_at"), "uniform_resource_id").select(
        "uniform_resource_id", "test_case_id", "uri", "ingested_at", change.alias("change"),
        F.col("o.title").alias("prev_title"), F.col("c.title").alias("title"),
        (F.size(steps("o")) - F.col("_kept")).alias("steps_removed"), (F.size(steps("c")) - F.col("_kept")).alias("steps_added"))
