"""Passed automated runs that did not carry out the steps their case plans."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.operators.records import case_master_columns
from casebook.sources.runs import distinct_runs

_FINDINGS = pa.list_(pa.struct([("finding", pa.string()), ("step", pa.string())]))


def _reduced(step: str) -> str:
    """SQL text: letters and digits of a step, in lower case."""
    return f"regexp_replace(lower(coalesce({step}, '')), '[^\\\\p{{L}}\\\\p{{N}}]', '')"


def findings(planned: list[str], run: list[str]) -> list[tuple[str, str | None]]:
    plan, done = Counter(planned), Counter(run)
    if plan == done:
        return [] if planned == run else [("reordered", None)]
    return [("not_run", s) for s in plan - done] + [("not_planned", s) for s in done - plan]


def _compared(planned: pa.Array, run: pa.Array) -> pa.Array:
    return pa.array((findings(p, r) for p, r in zip(planned.to_pylist(), run.to_pylist(), strict=True)), _FINDINGS)


def _run_texts() -> Column:
    """Texts of a run's steps that were not skipped, by step number."""
    done = "filter(steps, s -> NOT coalesce(lower(trim(s.status)) = 'skipped', false))"
    placed = f"array_sort(transform({done}, (s, i) -> named_struct('step', s.step, 'i', i, 'text', {_reduced('s.stepname')})))"
    return F.expr(f"transform({placed}, s -> s.text)")


def execution_drift(classified: DataFrame, run_result: DataFrame) -> DataFrame:
    """One row per case, finding and step that some passed run of the case shows.

    not_run: the run has a planned step less often than planned; not_planned: it has a step
    more often; reordered: exactly the planned steps in another order (step is null).
    Steps compare by their letters and digits, case ignored. Runs of a case with the same
    steps are counted first and compared once, however many there are."""
    cases = classified.filter("role = 'case' AND item_id IS NOT NULL").select(
        "uniform_resource_id", "ordinal", F.col("item_id").alias("test_case_id"), *case_master_columns("body"))
    cases = cases.filter("steps IS NOT NULL").select("uniform_resource_id", "ordinal", "test_case_id",
                                                     F.expr(f"transform(steps, s -> {_reduced('s')})").alias("planned"))
    runs = distinct_runs(run_result).filter("lower(trim(status)) = 'passed' AND size(steps) > 0")
    runs = runs.groupBy(F.col("test_case_fii").alias("test_case_id"), _run_texts().alias("run")).agg(
        F.count(F.lit(1)).alias("n"), F.max("start_time").alias("last_seen"))
    passed = runs.groupBy("test_case_id").agg(F.sum("n").alias("n_passed"))
    found = cases.join(runs, "test_case_id").withColumn(
        "_found", F.arrow_udf(_compared, "array<struct<finding: string, step: string>>")("planned", "run"))
    found = found.select("uniform_resource_id", "ordinal", "test_case_id", "n", "last_seen", F.inline("_found"))
    found = found.groupBy("uniform_resource_id", "ordinal", "finding", "step", "test_case_id").agg(
        F.sum("n").alias("n_runs"), F.max("last_seen").alias("last_seen"))
    return found.join(passed, "test_case_id").select("uniform_resource_id", "ordinal", "finding", "step", "test_case_id",
                                                     "n_runs", "n_passed", "last_seen")
