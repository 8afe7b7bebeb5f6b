"""Tracking tables (issues, projects, metrics): constraints, defaults, merges.

The tables declare keys, uniqueness, not-null and allowed-value rules that the
data does not always keep. Rules are data here: each becomes a grouped
aggregation, and all breaches come back as rows of one frame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.session import durable

#: Declared rules per table: primary key, unique keys, not-null columns, allowed values.
RULES = {
    "github_issue": {
        "pk": "issue_id",
        "unique": [["repo_name", "issue_number"]],
        "not_null": ["repo_name", "issue_number", "title", "state"],
        "check": {"state": ["open", "closed"]},
    },
    "custom_project": {
        "pk": "project_id",
        "unique": [["project_name"]],
        "not_null": ["project_name"],
        "check": {"status": ["active", "completed", "archived"]},
    },
    "custom_metric": {
        "pk": "metric_id",
        "unique": [],
        "not_null": ["metric_name"],
        "check": {},
    },
}


def _key_text(cols: list[str]) -> Column:
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws("#", *[F.col(c).cast("string") for c in cols])


def constraint_violations(tables: dict[str, DataFrame], rules: dict | None = None) -> DataFrame:
    """One row per (table, rule, key value) with the number of offending rows."""
    rules = rules or RULES
    parts = []
    for name, r in rules.items():
        df = tables[name]
        pk = r["pk"]

        def dup(cols: list[str], rule: str) -> DataFrame:
            g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") >= 2)
            return g.select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"),
                            _key_text(cols).alias("key_value"), "n_rows")

        parts.append(dup([pk], "pk"))
        for cols in r["unique"]:
            parts.append(dup(cols, "unique"))
        for c in r["not_null"]:
            g = df.filter(F.col(c).isNull()).groupBy(pk).agg(F.count(F.lit(1)).alias("n_rows"))
            parts.append(g.select(F.lit(name).alias("table_name"), F.lit(f"not_null:{c}").alias("rule"),
                                  F.col(pk).cast("string").alias("key_value"), "n_rows"))
        for c, allowed in r["check"].items():
            g = (df.filter(F.col(c).isNotNull() & ~F.col(c).isin(*allowed))
                 .groupBy(pk).agg(F.count(F.lit(1)).alias("n_rows")))
            parts.append(g.select(F.lit(name).alias("table_name"), F.lit(f"check:{c}").alias("rule"),
                                  F.col(pk).cast("string").alias("key_value"), "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def apply_defaults(df: DataFrame, as_of: str, defaults: dict[str, object],
                   time_columns: list[str]) -> DataFrame:
    """Fill declared defaults where values are absent; `as_of` stands for 'now'."""
    out = df
    for c, v in defaults.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    for c in time_columns:
        out = out.withColumn(c, F.coalesce(F.col(c), F.to_timestamp(F.lit(as_of))))
    return out


def apply_project_defaults(projects: DataFrame, as_of: str) -> DataFrame:
    return apply_defaults(projects, as_of, {"status": "active"}, ["created_at"])


def apply_issue_defaults(issues: DataFrame, as_of: str) -> DataFrame:
    return apply_defaults(issues, as_of, {}, ["created_at", "updated_at"])


def apply_metric_defaults(metrics: DataFrame, as_of: str) -> DataFrame:
    return apply_defaults(metrics, as_of, {}, ["recorded_at"])


def _without_conflicts(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Rows such that no two share an issue_id or a (repo_name, issue_number), and
    every other row shares one with a row that is chosen.

    In each round the rows that come first under both of their keys are chosen,
    and the rows that share a key with them are set aside."""
    order = F.struct(*cols)
    keys = (["issue_id"], ["repo_name", "issue_number"])
    left, chosen = durable(rows.distinct()), []
    while not left.isEmpty():
        first = left
        for i, key in enumerate(keys):
            least = left.groupBy(*key).agg(F.min(order).alias(f"_least{i}"))
            first = first.join(least, key)
        first = durable(first.filter((order == F.col("_least0")) & (order == F.col("_least1"))).select(*cols))
        chosen.append(first)
        for key in keys:
            left = left.join(first.select(*key), key, "left_anti")
        left = durable(left.select(*cols))
    return reduce(DataFrame.union, chosen, left)


def split_issue_batch(target: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows of an incoming issue batch.

    Accepted rows have a key the target does not hold (issue_id and
    (repo_name, issue_number)), a title and a state of 'open' or 'closed', and do
    not share a key with each other. Every other row is rejected with the first
    rule it breaks; exact repeats of an accepted row are that row. Merging the
    batch again therefore adds nothing."""
    known_id = target.select("issue_id").distinct().withColumn("_known_id", F.lit(True))
    known_rn = (target.select("repo_name", "issue_number").distinct()
                .withColumn("_known_rn", F.lit(True)))
    b = (batch.join(known_id, "issue_id", "left")
         .join(known_rn, ["repo_name", "issue_number"], "left"))
    reason = (F.when(F.col("_known_id").isNotNull(), "pk")
              .when(F.col("_known_rn").isNotNull(), "unique")
              .when(F.col("issue_id").isNull(), "not_null:issue_id")
              .when(F.col("repo_name").isNull(), "not_null:repo_name")
              .when(F.col("issue_number").isNull(), "not_null:issue_number")
              .when(F.col("title").isNull(), "not_null:title")
              .when(F.col("state").isNull() | ~F.col("state").isin("open", "closed"), "check:state"))
    cols = batch.columns
    b = b.withColumn("rule", reason).select(*cols, "rule")
    free = b.filter(F.col("rule").isNull()).select(*cols)
    ok = _without_conflicts(free, cols)
    taken = ok.select("issue_id").withColumn("_taken", F.lit(True))
    beaten = (free.distinct().exceptAll(ok).join(taken, "issue_id", "left")
              .select(*cols, F.when(F.col("_taken"), "pk").otherwise("unique").alias("rule")))
    return ok, b.filter(F.col("rule").isNotNull()).unionByName(beaten)


def merge_issue_batch(target: DataFrame, batch: DataFrame, as_of: str) -> DataFrame:
    """The tracking table after inserting the batch's new issues; merging the
    same batch again adds nothing."""
    ok, _ = split_issue_batch(target, batch)
    added = apply_issue_defaults(ok, as_of)
    return target.unionByName(added.select(*target.columns))


def open_issues_summary(issues: DataFrame) -> DataFrame:
    o = issues.filter(F.col("state") == "open")
    return o.groupBy("repo_name").agg(F.count(F.lit(1)).alias("open_count"),
                                      F.max("created_at").alias("latest_created_at"))


#: The same result in plain SQL (DuckDB, tables as views): open_issues_summary.
OPEN_ISSUES_SUMMARY_SQL = """
SELECT repo_name, count(*) AS open_count, max(created_at) AS latest_created_at
FROM github_issue WHERE state = 'open' GROUP BY repo_name
"""

#: The same result in plain SQL (DuckDB): apply_project_defaults with as_of 2026-01-01 00:00:00 UTC.
PROJECT_DEFAULTS_SQL = """
SELECT project_id, project_name, description, coalesce(status, 'active') AS status,
       coalesce(created_at, TIMESTAMPTZ '2026-01-01 00:00:00+00') AS created_at, owner
FROM custom_project
"""

#: The same result in plain SQL (DuckDB): constraint_violations.
CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'github_issue' AS table_name, 'pk' AS rule, issue_id AS key_value, count(*) AS n_rows
FROM github_issue GROUP BY issue_id HAVING count(*) >= 2
UNION ALL
SELECT 'github_issue', 'unique', repo_name || '#' || CAST(issue_number AS VARCHAR), count(*)
FROM github_issue GROUP BY repo_name, issue_number HAVING count(*) >= 2
UNION ALL
SELECT 'github_issue', 'not_null:' || c, issue_id, count(*) FROM (
  SELECT issue_id, 'repo_name' AS c FROM github_issue WHERE repo_name IS NULL
  UNION ALL SELECT issue_id, 'issue_number' FROM github_issue WHERE issue_number IS NULL
  UNION ALL SELECT issue_id, 'title' FROM github_issue WHERE title IS NULL
  UNION ALL SELECT issue_id, 'state' FROM github_issue WHERE state IS NULL) GROUP BY c, issue_id
UNION ALL
SELECT 'github_issue', 'check:state', issue_id, count(*)
FROM github_issue WHERE state NOT IN ('open', 'closed') GROUP BY issue_id
UNION ALL
SELECT 'custom_project', 'pk', project_id, count(*) FROM custom_project GROUP BY project_id HAVING count(*) >= 2
UNION ALL
SELECT 'custom_project', 'unique', project_name, count(*) FROM custom_project
GROUP BY project_name HAVING count(*) >= 2
UNION ALL
SELECT 'custom_project', 'not_null:project_name', project_id, count(*) FROM custom_project
WHERE project_name IS NULL GROUP BY project_id
UNION ALL
SELECT 'custom_project', 'check:status', project_id, count(*) FROM custom_project
WHERE status NOT IN ('active', 'completed', 'archived') GROUP BY project_id
UNION ALL
SELECT 'custom_metric', 'pk', metric_id, count(*) FROM custom_metric GROUP BY metric_id HAVING count(*) >= 2
UNION ALL
SELECT 'custom_metric', 'not_null:metric_name', metric_id, count(*) FROM custom_metric
WHERE metric_name IS NULL GROUP BY metric_id
"""


#: Spelt-out unit names and the short form they are reported under.
UNIT_ALIASES = {"milliseconds": "ms", "millisecond": "ms", "seconds": "s", "second": "s",
                "minutes": "min", "minute": "min", "kilobytes": "kb", "kilobyte": "kb",
                "percentage": "percent", "%": "percent"}


def metric_rollup(metrics: DataFrame) -> DataFrame:
    """Per metric, unit (lower-cased, spelt-out names shortened), project and
    environment (from the tags JSON): number of recorded values, mean, min, max
    and the newest dated value. Copies of a metric row count once; NULL and NaN values
    are left out of the statistics."""
    m = metrics.dropDuplicates(["metric_id"])
    unit = F.lower(F.trim("metric_unit"))
    unit = F.coalesce(F.element_at(F.create_map(*[x for kv in UNIT_ALIASES.items() for x in map(F.lit, kv)]),
                                   unit), unit)
    m = m.select("metric_name", unit.alias("unit"),
                 F.get_json_object("tags", "$.project").alias("project"),
                 F.get_json_object("tags", "$.env").alias("env"),
                 F.when(~F.isnan("metric_value"), F.col("metric_value")).alias("v"), "recorded_at", "metric_id")
    return m.groupBy("metric_name", "unit", "project", "env").agg(
        F.count("v").alias("n_values"), F.avg("v").alias("mean_value"), F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.max_by("v", F.when(F.col("v").isNotNull() & F.col("recorded_at").isNotNull(),
                             F.struct("recorded_at", "metric_id"))).alias("latest_value"))


#: The same result in plain SQL (DuckDB, tables as views): metric_rollup.
METRIC_ROLLUP_SQL = """
WITH m AS (SELECT * FROM custom_metric QUALIFY row_number() OVER (PARTITION BY metric_id) = 1),
u AS (
  SELECT metric_name,
         CASE lower(trim(metric_unit))
           WHEN 'milliseconds' THEN 'ms' WHEN 'millisecond' THEN 'ms' WHEN 'seconds' THEN 's'
           WHEN 'second' THEN 's' WHEN 'minutes' THEN 'min' WHEN 'minute' THEN 'min'
           WHEN 'kilobytes' THEN 'kb' WHEN 'kilobyte' THEN 'kb' WHEN 'percentage' THEN 'percent'
           WHEN '%' THEN 'percent' ELSE lower(trim(metric_unit)) END AS unit,
         json_extract_string(tags, '$.project') AS project, json_extract_string(tags, '$.env') AS env,
         CASE WHEN isnan(metric_value) THEN NULL ELSE metric_value END AS v, recorded_at, metric_id
  FROM m)
SELECT metric_name, unit, project, env, count(v) AS n_values, avg(v) AS mean_value, min(v) AS min_value,
       max(v) AS max_value,
       arg_max(v, struct_pack(r := recorded_at, i := metric_id))
         FILTER (WHERE v IS NOT NULL AND recorded_at IS NOT NULL) AS latest_value
FROM u GROUP BY metric_name, unit, project, env
"""
