"""Evidence state: latest per case, decided cycles, history, changes and as-of.

"Latest" means the greatest cycle compared as text (so 1.10 < 1.9, as authors'
tools order them) or, where asked, as a version (1.9 < 1.10), ties going to the
later section. Picks use `max_by` over a
struct key, which aggregates map-side; comparisons across versions of a file use
the skew-safe `rank_within` plus equi-joins instead of windows over a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.operators.ranking import rank_within

EVIDENCE_FIELDS = ["cycle", "cycle_date", "severity", "assignee", "status", "issue_id"]


def cycle_order(cycle: Column) -> Column:
    """Sort key of a cycle as a version: its numbers part by part, a missing part
    lowest (1 < 1.9 < 1.10 = 1.010); NULL for other text than dotted numbers.
    Numbers of any size compare by their length, then as text."""
    text = F.trim(cycle)
    digits = F.transform(F.split(text, r"\."), lambda part: F.regexp_replace(part, r"^0+(?=\d)", ""))
    return F.when(text.rlike(r"^[0-9]+(\.[0-9]+)*$"), F.transform(digits, lambda d: F.struct(F.length(d).alias("n"), d.alias("d"))))


def _recency(cycle: Column, version_order: bool) -> Column:
    keys = [cycle_order(cycle).alias("v")] if version_order else []
    return F.struct(*keys, cycle.alias("c"), F.col("ordinal"))


def latest_evidence(evidence: DataFrame, version_order: bool = False) -> DataFrame:
    e = evidence.filter(F.col("test_case_id").isNotNull())
    cols = ["ordinal", "project_name", *EVIDENCE_FIELDS]
    g = e.groupBy("uniform_resource_id", "test_case_id").agg(
        F.max_by(F.struct(*cols), _recency(F.col("cycle"), version_order)).alias("v"))
    return g.select("uniform_resource_id", "test_case_id", *[F.col("v")[c].alias(c) for c in cols])


def case_status(classified: DataFrame, version_order: bool = False) -> DataFrame:
    """One row per (document, case id): the first case section with that @id and
    its latest evidence (NULLs when it has none). Cases and evidence are reduced
    in a single aggregation by (document, case id)."""
    from casebook.operators.records import case_columns, evidence_columns, first_fields

    rows = classified.filter(F.col("role").isin("case", "evidence") & F.col("item_id").isNotNull())
    if "_f" not in rows.columns:
        rows = rows.withColumn("_f", first_fields("body"))
    is_case = F.col("role") == "case"
    is_ev = F.col("role") == "evidence"
    case = F.struct(F.trim("title").alias("test_case_title"), *case_columns("_f"))
    ev = F.struct(*evidence_columns("_f"))
    g = rows.groupBy("uniform_resource_id", F.col("item_id").alias("test_case_id")).agg(
        F.first("uri").alias("uri"), F.first("file_basename").alias("file_basename"),
        F.first("project_name").alias("project_name"),
        F.min_by(F.when(is_case, case), F.when(is_case, F.col("ordinal"))).alias("c"),
        F.max_by(F.when(is_ev, ev), F.when(is_ev, _recency(ev["cycle"], version_order)))
        .alias("e"),
        F.max(is_case.cast("int")).alias("_has_case"))
    g = g.filter(F.col("_has_case") == 1)
    return g.select("uniform_resource_id", "uri", "file_basename", "test_case_id",
                    F.col("c.test_case_title").alias("test_case_title"),
                    F.col("c.requirement_id").alias("requirement_id"), "project_name",
                    F.col("e.cycle").alias("latest_cycle"), F.col("e.status").alias("test_case_status"),
                    F.col("e.severity").alias("severity"), F.col("e.assignee").alias("latest_assignee"),
                    F.col("e.issue_id").alias("latest_issue_id"))


def case_evidence_json(evidence: DataFrame) -> DataFrame:
    e = evidence.filter(F.col("test_case_id").isNotNull())
    g = e.groupBy("uniform_resource_id", "test_case_id").agg(
        F.array_sort(F.collect_list(F.struct("ordinal", *EVIDENCE_FIELDS))).alias("_ev"))
    events = F.transform("_ev", lambda x: F.struct(*[x[c].alias(c) for c in EVIDENCE_FIELDS]))
    return g.select("uniform_resource_id", "test_case_id", F.size("_ev").alias("n_events"),
                    events.alias("events"))


def decided_case_status(evidence: DataFrame) -> DataFrame:
    """Rows of each (case, project)'s highest decided cycle, all repeats kept."""
    d = evidence.filter(F.col("test_case_id").isNotNull()
                        & F.col("status").isin("passed", "failed", "reopen"))
    top = d.groupBy("test_case_id", "project_name").agg(F.max("cycle").alias("_top"))
    j = d.join(top, (d["test_case_id"] == top["test_case_id"])
               & d["project_name"].eqNullSafe(top["project_name"])
               & d["cycle"].eqNullSafe(top["_top"]), "left_semi")
    return j.select("uniform_resource_id", "ordinal", "project_name", "test_case_id", "cycle",
                    "status", "assignee", "severity")


def titled_evidence(classified: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Evidence of every version (plus `extra` section columns) with the title of the
    first case section of the same version that carries the row's case id. One pass over
    the classified sections: the title comes from a window over (version, case id), which
    is bounded by a document."""
    from pyspark.sql import Window

    from casebook.operators.records import evidence_columns, first_fields

    rows = classified.filter(F.col("role").isin("case", "evidence"))
    if "_f" not in rows.columns:
        # Fields are read first: section bodies would be the bulk of the window's shuffle.
        rows = rows.withColumn("_f", first_fields("body")).drop("body")
    w = Window.partitionBy("uniform_resource_id", "item_id")
    title = F.min(F.when((F.col("role") == "case") & F.col("item_id").isNotNull(),
                         F.struct("ordinal", F.trim("title").alias("t")))).over(w)["t"]
    rows = rows.withColumn("test_case_title", title).filter(F.col("role") == "evidence")
    return rows.select("uniform_resource_id", *extra, "uri", "ingested_at", "ordinal",
                       F.col("item_id").alias("test_case_id"), "test_case_title", *evidence_columns("_f"))


def evidence_history(classified_history: DataFrame) -> DataFrame:
    """Every version's evidence with the version's rank and the case title."""
    return titled_evidence(classified_history, ("rn",)).select(
        "uniform_resource_id", "uri", "ingested_at", "rn", "ordinal", "test_case_id", "test_case_title",
        *[c for c in EVIDENCE_FIELDS if c != "issue_id"])


def version_states(records_history: DataFrame) -> DataFrame:
    """State of every (version, case): its latest evidence in that version,
    with the version's ordering key (ingested_at, last_modified_at nulls
    first, id)."""
    e = records_history.filter(F.col("test_case_id").isNotNull())
    g = e.groupBy("uniform_resource_id", "test_case_id").agg(
        F.first("uri").alias("uri"), F.first("ingested_at").alias("ingested_at"),
        F.first("last_modified_at").alias("last_modified_at"),
        F.max_by(F.struct(*EVIDENCE_FIELDS), F.struct("cycle", "ordinal")).alias("s"))
    return g.select("uri", "test_case_id", "uniform_resource_id", "ingested_at", "last_modified_at",
                    *[F.col("s")[c].alias(c) for c in EVIDENCE_FIELDS])


def ingestion_order() -> list:
    return [F.col("ingested_at").asc(), F.col("last_modified_at").asc_nulls_first(),
            F.col("uniform_resource_id").asc()]


def evidence_changes(states: DataFrame, latest_time: DataFrame) -> DataFrame:
    """Cases whose state in the latest ingestion batch differs from the nearest
    earlier version holding the case, or that are new there.

    `latest_time` is a one-row frame with column `ingested_at`: the greatest
    ingestion time of all versions."""
    ranked = rank_within(states, ["uri", "test_case_id"], ingestion_order(), name="k")
    batch = ranked.join(F.broadcast(latest_time.select("ingested_at")), "ingested_at", "left_semi")
    last = batch.groupBy("uri", "test_case_id").agg(F.max("k").alias("k"))
    cur = ranked.join(last, ["uri", "test_case_id", "k"], "left_semi")
    prev = ranked.select("uri", "test_case_id", (F.col("k") + 1).alias("k"),
                         *[F.col(c).alias("prev_" + c) for c in EVIDENCE_FIELDS])
    j = cur.join(prev, ["uri", "test_case_id", "k"], "left")
    same = F.lit(True)
    for c in EVIDENCE_FIELDS:
        same = same & F.col(c).eqNullSafe(F.col("prev_" + c))
    new = F.col("k") == 1
    j = j.filter(new | ~same)
    return j.select("uri", "test_case_id", "uniform_resource_id", "ingested_at",
                    F.when(new, "new").otherwise("changed").alias("change"),
                    "cycle", "status", "severity", "prev_cycle", "prev_status", "prev_severity")


def state_intervals(states: DataFrame) -> DataFrame:
    """When each state was valid: from its version's ingestion (valid_from) to that of the
    next version of the file that holds the case (valid_to, null for the last one). Of
    versions ingested at the same time only the last one's state was ever valid."""
    lasting = states.groupBy("uri", "test_case_id", F.col("ingested_at").alias("valid_from")).agg(
        F.max_by(F.struct("uniform_resource_id", *EVIDENCE_FIELDS),
                 F.struct("last_modified_at", "uniform_resource_id")).alias("s"))
    ranked = rank_within(lasting, ["uri", "test_case_id"], [F.col("valid_from").asc()], name="k")
    after = ranked.select("uri", "test_case_id", (F.col("k") - 1).alias("k"), F.col("valid_from").alias("valid_to"))
    return ranked.join(after, ["uri", "test_case_id", "k"], "left").select(
        "uri", "test_case_id", F.col("s.uniform_resource_id").alias("uniform_resource_id"), "valid_from", "valid_to",
        *[F.col("s")[c].alias(c) for c in EVIDENCE_FIELDS])


def intervals_as_of(intervals: DataFrame, times: DataFrame) -> DataFrame:
    """For every ingestion time T the states valid then.

    Times are numbered once (a small, time-sized table), every state is expanded over the
    time numbers it covers, and the rows come from an equi-join on the number:
    output-linear, no cross join and no range join."""
    t = rank_within(times.select("ingested_at").distinct().withColumn("_g", F.lit(0)),
                    ["_g"], [F.col("ingested_at").asc()], name="t", count_name="n_t").drop("_g")
    start = t.select(F.col("ingested_at").alias("valid_from"), "t", "n_t")
    end = t.select(F.col("ingested_at").alias("valid_to"), (F.col("t") - 1).alias("t_end"))
    spans = intervals.join(start, "valid_from").join(end, "valid_to", "left")
    grid = spans.withColumn("t", F.explode(F.sequence("t", F.coalesce("t_end", "n_t"))))
    out = grid.join(t.select("t", F.col("ingested_at").alias("as_of")), "t")
    return out.select("as_of", "uri", "test_case_id", "uniform_resource_id", F.col("valid_from").alias("ingested_at"), *EVIDENCE_FIELDS)


def evidence_as_of(states: DataFrame, times: DataFrame) -> DataFrame:
    """For every ingestion time T and (uri, case): the state from the newest
    version of the uri ingested at or before T that holds the case."""
    return intervals_as_of(state_intervals(states), times)
