"""Evidence sections that plans still lack for automated runs, and plans with them.

A run result names its case and cycle. Where a plan has the case but no evidence of
that cycle, the section is written as an author would, from the cycle's last run.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.sources.markdown import outline

#: The section below its heading: id, cycle, date and status, and the run's file.
SECTION = """%s Evidence

@id %s

```yaml META
  cycle: %s
  cycle-date: %s
  status: %s
```

**Attachment**

- [Results JSON](../%s)
"""


def last_runs(runs: DataFrame) -> DataFrame:
    """The last run of every case and cycle (see `ingest_run_results`)."""
    last = F.max_by(F.struct("status", "start_time", F.col("uri").alias("run_uri")), F.struct("start_time", "uniform_resource_id"))
    return (runs.filter("test_case_fii IS NOT NULL AND cycle != ''").groupBy(F.col("test_case_fii").alias("test_case_id"), "cycle")
            .agg(last.alias("run")).select("test_case_id", "cycle", "run.*"))


def missing_evidence(cases: DataFrame, roles: DataFrame, evidence: DataFrame, runs: DataFrame) -> DataFrame:
    """One row for every case and cycle that has runs but no evidence in its plan, with
    the Markdown of the section to add.

    `cases` are classified sections, `roles` the depth-to-role rows of their documents,
    `evidence` their evidence records and `runs` the ingested run results. Only cases
    whose next heading level is for evidence count; of an id that a document repeats,
    the first. Runs whose path names no cycle are left out."""
    level = roles.filter("role = 'evidence'").select("uniform_resource_id", (F.col("depth") - 1).alias("depth"))
    places = (cases.filter("role = 'case' AND item_id IS NOT NULL").join(level, ["uniform_resource_id", "depth"])
              .groupBy("uniform_resource_id", "uri", F.col("item_id").alias("test_case_id"))
              .agg(F.min(F.struct("ordinal", "depth")).alias("at"))
              .select("uniform_resource_id", "uri", "test_case_id", "at.ordinal", "at.depth"))
    known = evidence.select("uniform_resource_id", "test_case_id", "cycle")
    rows = places.join(last_runs(runs), "test_case_id").join(known, known.columns, "left_anti")
    # The day in UTC, whatever the session's time zone is.
    day = F.date_from_unix_date(F.floor(F.unix_micros("start_time") / F.lit(86_400_000_000)).cast("int"))
    rows = rows.withColumn("cycle_date", day)
    text = F.format_string(SECTION, F.repeat(F.lit("#"), F.col("depth") + 1), "test_case_id", "cycle",
                           F.date_format("cycle_date", "MM-dd-yyyy"), "status", "run_uri")
    return rows.select("uniform_resource_id", "ordinal", "cycle", "uri", "test_case_id", "cycle_date", "status", "run_uri",
                       text.alias("markdown"))


def with_sections(content: str, headings: list[dict], open_fence: int, added: list[dict]) -> str:
    """`content` with each text of `added` (ordinal, markdown) at the end of the section
    with that ordinal. `headings` holds line (from 0) and depth of every section and
    `open_fence` the line of a fence that never closes, or -1; that one is closed before
    a section follows it. All lines of `content` stay as they are."""
    lines = content.splitlines(keepends=True) if "\r" not in content.replace("\r\n", "") else content.split("\n")
    if lines and not lines[0].endswith("\n") and "\n" in content:       # single carriage returns end no line
        lines = [line + "\n" for line in lines[:-1]] + [lines[-1]] * bool(lines[-1])
    end = "\r\n" if "\r\n" in content else "\n"
    places: dict[int, list[str]] = {}
    for new in added:
        depth = headings[new["ordinal"] - 1]["depth"]
        after = (h["line"] for h in headings[new["ordinal"]:] if h["depth"] <= depth)
        places.setdefault(next(after, len(lines)), []).append(new["markdown"].replace("\n", end))
    out = []
    for i in range(len(lines) + 1):
        if i in places:
            if out and not out[-1].endswith("\n"):
                out.append(end)
            if i == len(lines) and open_fence >= 0:
                mark = lines[open_fence]
                out.append(mark[:len(mark) - len(mark.lstrip(mark[0]))] + end)
            if out and out[-1].strip():
                out.append(end)
            out.append(end.join(places[i]))
            if i < len(lines):
                out.append(end)
        out += lines[i:i + 1]
    return "".join(out)


def _extended(content: pa.Array, headings: pa.Array, open_fence: pa.Array, added: pa.Array) -> pa.Array:
    columns = (c.to_pylist() for c in (content, headings, open_fence, added))
    return pa.array((with_sections(*row) for row in zip(*columns, strict=True)), pa.string())


def extended_plans(resource: DataFrame, missing: DataFrame) -> DataFrame:
    """uniform_resource_id, uri and new content of every plan in `resource` that
    `missing` has sections for. New sections stand at the end of their case, by cycle."""
    added = F.array_sort(F.collect_list(F.struct("ordinal", "cycle", "markdown"))).alias("added")
    plans = resource.select("uniform_resource_id", "uri", "content").join(
        missing.groupBy("uniform_resource_id").agg(added), "uniform_resource_id")
    headings = F.transform("_h", lambda h: F.struct(h["i"].alias("line"), F.length(h["h"]).alias("depth")))
    extended = F.arrow_udf(_extended, "string")
    return outline(plans).select("uniform_resource_id", "uri",
                                 extended("content", headings, F.col("_fs.open"), "added").alias("content"))
