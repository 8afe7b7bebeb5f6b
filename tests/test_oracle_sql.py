"""Queries whose result plain SQL can state, compared with DuckDB running the
the plain-SQL statement of the same result kept beside each query, over the same Parquet tables."""

import datetime as dt
import glob
import os

import duckdb
import pytest

from casebook.operators import documents, issues, sections, tracking
from casebook.plans import queries as q
from casebook.sources import runs

CASES = {
    "open_issues_summary": tracking.OPEN_ISSUES_SUMMARY_SQL,
    "apply_project_defaults": tracking.PROJECT_DEFAULTS_SQL,
    "constraint_violations": tracking.CONSTRAINT_VIOLATIONS_SQL,
    "ingest_run_results": runs.RUN_RESULTS_SQL,
    "run_steps": runs.RUN_STEPS_SQL,
    "resource_documents": documents.RESOURCE_DOCUMENTS_SQL,
    "version_history": documents.VERSION_HISTORY_SQL,
    "latest_snapshot": documents.LATEST_SNAPSHOT_SQL,
    "ingestion_times": documents.INGESTION_TIMES_SQL,
    "load_issue_detail": issues.ISSUE_DETAIL_SQL,
    "metric_rollup": tracking.METRIC_ROLLUP_SQL,
    "role_map": sections.ROLE_MAP_SQL,
}


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    return v


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(root, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_plain_sql(spark, data_dir, sub, name):
    root = os.path.join(data_dir, sub)
    cols, want = duck(root, CASES[name])
    df = getattr(q, name)(spark, root)
    assert sorted(df.columns) == sorted(cols)
    got = [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    want = [tuple(norm(v) for v in row) for row in want]
    assert sorted(got, key=repr) == sorted(want, key=repr)
