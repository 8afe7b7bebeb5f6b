"""The issue tap's JSON-lines log: messages, records per stream, bookmark.

A line is a message when it parses as a JSON object with a string `type`;
anything else (truncated JSON, log text, empty lines) is set aside, never fatal.
Order is (file, line_no): file names sort by run start time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.tree import STRICT_JSON, is_valid_json

#: Streams whose records are kept (as selected for the tap).
SELECTED_STREAMS = ["issues", "pull_requests", "commits", "comments", "releases"]

_MESSAGE = "type string, stream string, record string, value string"
_ISSUE = ("id long, number long, title string, state string, created_at string, "
          "user struct<login: string>, body string")
#: `**Test Case ID : [TC-...]**` in an issue body.
TEST_CASE_ID_RE = r"\*\*Test Case ID : \[(.*?)\]\*\*"


def parse_messages(lines: DataFrame) -> DataFrame:
    """Every line with is_message, type, stream, record (compact JSON, keys as
    written) and value (compact JSON)."""
    m = F.from_json(F.col("line"), _MESSAGE, STRICT_JSON)
    # Any value can be read as text; a string cannot be read as anything else.
    text_only = m["type"].isNotNull()
    for other in ("double", "boolean", "array<string>", "map<string,string>"):
        text_only &= F.from_json(F.col("line"), f"type {other}")["type"].isNull()
    is_msg = F.ltrim("line").startswith("{") & is_valid_json(F.col("line")) & text_only
    return lines.select("file", "line_no", "line", F.coalesce(is_msg, F.lit(False)).alias("is_message"),
                        m["type"].alias("type"), m["stream"].alias("stream"),
                        m["record"].alias("record_json"), m["value"].alias("value_json"))


def malformed_lines(messages: DataFrame) -> DataFrame:
    return messages.filter(~F.col("is_message")).select("file", "line_no", "line")


def stream_records(messages: DataFrame, streams: list[str] | None = None) -> DataFrame:
    streams = streams or SELECTED_STREAMS
    r = messages.filter(F.col("is_message") & (F.col("type") == "RECORD")
                        & F.col("stream").isin(*streams))
    return r.select("file", "line_no", "stream", "record_json")


def tap_bookmark(messages: DataFrame) -> DataFrame:
    """The last STATE message: zero or one row."""
    s = messages.filter(F.col("is_message") & (F.col("type") == "STATE"))
    last = s.agg(F.max_by(F.struct("file", "line_no", "value_json"), F.struct("file", "line_no")).alias("b"))
    return last.filter(F.col("b").isNotNull()).select(
        F.col("b.file").alias("file"), F.col("b.line_no").alias("line_no"),
        F.col("b.value_json").alias("bookmark_json"))


def issue_rows(records: DataFrame) -> DataFrame:
    """Issue records with an integer id, typed."""
    r = records.filter(F.col("stream") == "issues").withColumn("r", F.from_json("record_json", _ISSUE))
    id_type = F.schema_of_variant(F.try_variant_get(F.try_parse_json("record_json"), "$.id", "variant"))
    r = r.filter(F.col("r.id").isNotNull() & id_type.isin("TINYINT", "SMALLINT", "INT", "BIGINT"))
    body = F.col("r.body")
    return r.select(F.col("r.id").alias("id"), F.col("r.number").alias("number"),
                    F.col("r.title").alias("title"), F.lower("r.state").alias("state"),
                    F.col("r.created_at").alias("created_at"), F.col("r.user.login").alias("login"),
                    F.when(body.rlike(TEST_CASE_ID_RE), F.regexp_extract(body, TEST_CASE_ID_RE, 1))
                    .alias("test_case_id"), "file", "line_no")


def upsert_issues(rows: DataFrame) -> DataFrame:
    """One row per issue id: the last message for it (by file, line_no) wins.
    An associative pick, so batches may be merged in any grouping."""
    cols = [c for c in rows.columns if c != "id"]
    g = rows.groupBy("id").agg(F.max_by(F.struct(*cols), F.struct("file", "line_no")).alias("v"))
    return g.select("id", *[F.col("v")[c].alias(c) for c in cols])
