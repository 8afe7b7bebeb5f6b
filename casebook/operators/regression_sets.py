"""A small set of test cases that covers all requirements and planned steps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.operators.records import case_master_columns, field, first_fields
from casebook.session import durable, stored


def covering_cases(classified: DataFrame) -> DataFrame:
    """Cases with the items they cover: their requirement and each distinct step text."""
    c = classified.filter("role = 'case' AND item_id IS NOT NULL AND project_name IS NOT NULL").withColumn("_f", first_fields("body"))
    c = c.select("uniform_resource_id", "ordinal", "project_name", F.col("item_id").alias("test_case_id"),
                 field("_f", "requirementid").alias("requirement_id"), *case_master_columns("body"))
    items = F.expr("array_distinct(filter(concat(array(named_struct('kind', 'requirement', 'text', requirement_id)), "
                   "transform(coalesce(steps, array()), s -> named_struct('kind', 'step', 'text', s))), i -> i.text IS NOT NULL))")
    return c.select("uniform_resource_id", "ordinal", "project_name", "test_case_id", items.alias("items"))


def smallest_test_set(cases: DataFrame) -> DataFrame:
    """For each project few `cases` (see covering_cases) that cover all its items.

    The greedy choice takes the case with the most uncovered items, again and again,
    which needs at most 1 + ln(m) times the fewest possible cases, if none covers more
    than m items. Many cases are chosen at once here: each that comes first at all of its
    uncovered items, as no other choice can change its turn. Equal cases are ordered by a
    hash, so that such choices are spread over the whole table and rounds are few."""
    cases = stored(cases.filter("size(items) > 0").withColumn("case_no", F.monotonically_increasing_id()))
    left = cases.select("project_name", "case_no", F.explode("items").alias("item"))
    chosen = []
    while not left.isEmpty():
        gain = F.count(F.lit(1)).over(Window.partitionBy("case_no"))
        first = F.max(F.struct("gain", F.xxhash64("case_no").alias("turn"), "case_no")).alias("first")
        best = durable(left.withColumn("gain", gain).groupBy("project_name", "item").agg(first))
        won = best.groupBy("first.case_no", "first.gain").agg(F.count(F.lit(1)).alias("n")).filter("n = gain").select("case_no")
        chosen.append(won)
        covered = best.select("project_name", "item", "first.case_no").join(won, "case_no").select("project_name", "item")
        left = durable(left.join(covered, ["project_name", "item"], "left_anti"))
    rows = cases.select("case_no", "uniform_resource_id", "ordinal", "project_name", "test_case_id",
                        F.size("items").cast("long").alias("covers"))
    return rows.join(reduce(DataFrame.union, chosen), "case_no", "left_semi").drop("case_no") if chosen else rows.limit(0).drop("case_no")
