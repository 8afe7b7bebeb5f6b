"""Raw Markdown versions -> section rows, without an external parser.

Each file stays in one row: lines come from `split`, fences are paired over the
(few) fence lines of the file with one fold, and headings are the lines outside
front matter and fences. Only the final explode makes one row per heading, so
the job is narrow and scales with the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.sqlexpr import CHECKBOX_RE, lit
from casebook.operators.sections import pin

#: Opening fence: three or more backticks or tildes at the start of a line.
FENCE_OPEN_RE = r"^(`{3,}|~{3,})"
#: Closing fence: only fence characters (and trailing blanks) on the line.
FENCE_CLOSE_RE = r"^(`{3,}|~{3,})[ \t]*$"
#: ATX heading: 1 to 6 `#` and a space.
HEADING_RE = r"(?s)^(#{1,6}) (.*)\z"

_IV = "array<struct<o:int,c:int>>"


def _fence_state(lines: Column, start: Column) -> Column:
    """struct<spans array<struct<o,c>>, open int>: closed fence spans (line
    indexes, 0-based) from line `start` on, and the index of a fence left open
    (-1 when all are closed)."""
    cands = F.filter(F.transform(lines, lambda l, i: F.struct(
        i.alias("i"), F.regexp_extract(l, FENCE_OPEN_RE, 1).alias("f"),
        l.rlike(FENCE_CLOSE_RE).alias("can_close"))), lambda x: (x["i"] >= start) & (x["f"] != ""))
    init = F.struct(F.array().cast(_IV).alias("spans"), F.lit(-1).alias("open"),
                    F.lit("").alias("ch"), F.lit(0).alias("len"))

    def step(acc: Column, x: Column) -> Column:
        in_fence = acc["open"] >= 0
        closes = in_fence & x["can_close"] & (F.substring(x["f"], 1, 1) == acc["ch"]) & \
            (F.length(x["f"]) >= acc["len"])
        return (F.when(closes, F.struct(
            F.concat(acc["spans"], F.array(F.struct(acc["open"].alias("o"), x["i"].alias("c")))).alias("spans"),
            F.lit(-1).alias("open"), F.lit("").alias("ch"), F.lit(0).alias("len")))
            .when(in_fence, acc)
            .otherwise(F.struct(acc["spans"].alias("spans"), x["i"].alias("open"),
                                F.substring(x["f"], 1, 1).alias("ch"), F.length(x["f"]).alias("len"))))

    return F.aggregate(cands, init, step)


def outline(resource: DataFrame) -> DataFrame:
    """`resource` with the lines of each content (`_lines`), its fences (`_fs`, see
    `_fence_state`) and its headings (`_h`: line i from 0, marks h, title t)."""
    text = F.replace(F.col("content"), F.lit("\r\n"), F.lit("\n"))
    d = pin(resource, F.split(text, "\n", -1), "_lines")
    first_close = F.get(F.filter(F.transform("_lines", lambda l, i: F.struct(i.alias("i"), l.alias("l"))),
                                 lambda x: (x["i"] > 0) & (x["l"] == "---")), 0)["i"]
    fm_end = F.when(F.get("_lines", 0) == "---", first_close)
    d = d.withColumn("_start", F.coalesce(fm_end + 1, F.lit(0)))
    d = pin(d, _fence_state(F.col("_lines"), F.col("_start")), "_fs")
    inside = lambda i: F.exists(F.col("_fs.spans"), lambda s: (i > s["o"]) & (i < s["c"])) | \
        ((F.col("_fs.open") >= 0) & (i > F.col("_fs.open")))
    heads = F.filter(F.transform("_lines", lambda l, i: F.struct(
        i.alias("i"), F.regexp_extract(l, HEADING_RE, 1).alias("h"),
        F.regexp_extract(l, HEADING_RE, 2).alias("t"), inside(i).alias("in"))),
        lambda x: (x["i"] >= F.col("_start")) & (x["h"] != "") & ~x["in"])
    return pin(d, heads, "_h")


def markdown_sections(resource: DataFrame) -> DataFrame:
    """One row per ATX heading of every version: ordinal, depth, title (as
    written, trailing spaces kept) and own_text (lines up to the next heading,
    without leading and trailing blank lines). Adds unclosed_fence_line to every
    row (NULL when all fences close)."""
    d = outline(resource.select("uniform_resource_id", "uri", "created_at", "content"))
    n = F.size("_lines")
    secs = F.transform("_h", lambda h, k: F.struct(
        (k + 1).alias("ordinal"), F.length(h["h"]).alias("depth"), h["t"].alias("title"),
        F.slice("_lines", h["i"] + 2,
                F.coalesce(F.get("_h", k + 1)["i"], n) - h["i"] - 1).alias("own")))
    rows = d.select("uniform_resource_id", "uri", "created_at",
                    F.when(F.col("_fs.open") >= 0, F.col("_fs.open") + 1).alias("unclosed_fence_line"),
                    F.inline(secs))
    blank = lambda l: F.trim(F.regexp_replace(l, r"\s", " ")) == ""
    idx = F.transform("own", lambda l, i: F.struct(i.alias("i"), blank(l).alias("b")))
    lo = F.get(F.filter(idx, lambda x: ~x["b"]), 0)["i"]
    hi = F.try_element_at(F.filter(idx, lambda x: ~x["b"]), F.lit(-1))["i"]
    own = F.when(lo.isNotNull(), F.array_join(F.slice("own", lo + 1, hi - lo + 1), "\n"))
    return rows.select("uniform_resource_id", "uri", "created_at", "ordinal", "depth", "title",
                       F.coalesce(own, F.lit("")).alias("own_text"), "unclosed_fence_line")


def ingest_markdown_plans(resource: DataFrame) -> DataFrame:
    return markdown_sections(resource).select("uniform_resource_id", "uri", "ordinal", "depth",
                                              "title", "own_text")


def unclosed_fences(resource: DataFrame) -> DataFrame:
    """Files whose last opened fence never closes, with that fence's line (1-based)."""
    text = F.replace(F.col("content"), F.lit("\r\n"), F.lit("\n"))
    d = pin(resource.select("uniform_resource_id", "uri", "content"), F.split(text, "\n", -1),
            "_lines").drop("content")
    first_close = F.get(F.filter(F.transform("_lines", lambda l, i: F.struct(i.alias("i"), l.alias("l"))),
                                 lambda x: (x["i"] > 0) & (x["l"] == "---")), 0)["i"]
    start = F.coalesce(F.when(F.get("_lines", 0) == "---", first_close) + 1, F.lit(0))
    d = pin(d, _fence_state(F.col("_lines"), start), "_fs")
    return d.filter(F.col("_fs.open") >= 0).select("uniform_resource_id", "uri",
                                                   (F.col("_fs.open") + 1).alias("fence_line"))


def write_markdown_sections(sections: DataFrame, out: str) -> None:
    """Write section rows as a table partitioned by ingestion date."""
    (sections.withColumn("ingest_date", F.to_date("created_at"))
     .write.mode("overwrite").partitionBy("ingest_date").parquet(out))


#: A list item line: indentation, bullet or number, text.
ITEM_RE = r"^(\s*)(?:[-*+]|\d+[.)])\s+(.*)$"


def markdown_nodes(resource: DataFrame) -> DataFrame:
    """The node tree of every version's raw Markdown as rows.

    One row per node: sections (headings), and in each section's own body, in
    order, paragraphs (runs of text lines), lists (runs of item lines, items
    with level from the indentation and checkbox state) and fenced code blocks
    (language, info word, code). section_ordinal and parent_ordinal give the
    tree; pos is the node's 1-based place among the section's own nodes.

    Lines become rows (one shuffle of lines by document); fences are paired per
    document first, and windows over a document's lines number sections and
    nodes, so no document is handled outside Spark's partitioning."""
    text = F.replace(F.col("content"), F.lit("\r\n"), F.lit("\n"))
    d = pin(resource.select("uniform_resource_id", "uri", "content"), F.split(text, "\n", -1),
            "_lines").drop("content")
    first_close = F.get(F.filter(F.transform("_lines", lambda l, i: F.struct(i.alias("i"), l.alias("l"))),
                                 lambda x: (x["i"] > 0) & (x["l"] == "---")), 0)["i"]
    d = d.withColumn("_start", F.coalesce(F.when(F.get("_lines", 0) == "---", first_close) + 1, F.lit(0)))
    d = pin(d, _fence_state(F.col("_lines"), F.col("_start")), "_fs")
    kinds = F.expr(f"""transform(_lines, (ml, mi) -> named_struct('i', mi, 'line', ml, 'kind',
        CASE WHEN mi < _start THEN 'front'
             WHEN exists(_fs.spans, s -> s.o = mi) OR _fs.open = mi THEN 'fence_open'
             WHEN exists(_fs.spans, s -> s.c = mi) THEN 'fence_close'
             WHEN exists(_fs.spans, s -> mi > s.o AND mi < s.c) OR (_fs.open >= 0 AND mi > _fs.open) THEN 'code'
             WHEN ml RLIKE {lit(HEADING_RE)} THEN 'heading'
             WHEN trim(ml) = '' THEN 'blank'
             WHEN ml RLIKE {lit(ITEM_RE)} THEN 'item'
             ELSE 'text' END))""")
    d = pin(d, kinds, "_k").drop("_lines", "_fs")
    starts = F.expr("""transform(_k, (mk, mi) -> named_struct('i', mk.i, 'line', mk.line, 'kind', mk.kind,
        'start', CASE WHEN mk.kind IN ('heading', 'fence_open') THEN 1
                      WHEN mk.kind IN ('item', 'text') AND (mi = 0 OR _k[mi - 1].kind != mk.kind) THEN 1
                      ELSE 0 END))""")
    rows = d.select("uniform_resource_id", "uri", F.inline(starts))
    rows = rows.filter(~F.col("kind").isin("front", "blank"))
    w = Window.partitionBy("uniform_resource_id").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    rows = (rows.withColumn("section_ordinal", F.sum((F.col("kind") == "heading").cast("int")).over(w))
            .withColumn("node_no", F.sum("start").over(w)))
    nodes = rows.groupBy("uniform_resource_id", "uri", "section_ordinal", "node_no").agg(
        F.min_by("kind", "i").alias("kind"), F.array_sort(F.collect_list(F.struct("i", "line"))).alias("ls"))
    first = F.col("ls")[0]["line"]
    body_lines = F.transform("ls", lambda x: x["line"])
    info = F.trim(F.regexp_replace(first, r"^(`{3,}|~{3,})", ""))
    code_lines = F.expr("slice(transform(ls, x -> x.line), 2, "
                        "size(ls) - CASE WHEN ls[size(ls) - 1].line RLIKE '^(`{3,}|~{3,})[ \\t]*$' "
                        "AND size(ls) > 1 THEN 2 ELSE 1 END)")
    items = F.expr(f"""transform(ls, (x, k) -> named_struct('pos', k + 1,
        'level', CAST(floor(length(regexp_extract(x.line, {lit(ITEM_RE)}, 1)) / 2) + 1 AS INT),
        'checked', CASE WHEN regexp_extract(regexp_extract(x.line, {lit(ITEM_RE)}, 2), {lit(CHECKBOX_RE)}, 1) = ''
                        THEN CAST(NULL AS BOOLEAN)
                        ELSE lower(regexp_extract(regexp_extract(x.line, {lit(ITEM_RE)}, 2),
                                                  {lit(CHECKBOX_RE)}, 1)) = 'x' END,
        'text', trim(regexp_replace(regexp_extract(x.line, {lit(ITEM_RE)}, 2), {lit(CHECKBOX_RE)}, ''))))""")
    kind = F.col("kind")
    out = nodes.select(
        "uniform_resource_id", "uri", "section_ordinal", "node_no",
        F.when(kind == "heading", "section").when(kind == "fence_open", "code_block")
        .when(kind == "item", "list").otherwise("paragraph").alias("kind"),
        F.when(kind == "heading", F.length(F.regexp_extract(first, HEADING_RE, 1))).alias("depth"),
        F.when(kind == "heading", F.regexp_extract(first, HEADING_RE, 2)).alias("title"),
        F.when(kind == "text", F.array_join(body_lines, "\n")).alias("text"),
        F.when(kind == "fence_open", F.nullif(F.regexp_extract(info, r"^(\S*)", 1), F.lit(""))).alias("lang"),
        F.when(kind == "fence_open", F.trim(F.regexp_replace(info, r"^\S*", ""))).alias("info"),
        F.when(kind == "fence_open", F.array_join(code_lines, "\n")).alias("code"),
        F.when(kind == "item", items).alias("items"))
    ws = Window.partitionBy("uniform_resource_id", "section_ordinal").orderBy("node_no")
    out = out.withColumn("pos", F.when(F.col("kind") != "section", F.row_number().over(ws) - 1).cast("int"))
    # Parent of a section: the nearest earlier section with a smaller depth.
    secs = out.filter(F.col("kind") == "section").select("uniform_resource_id", "section_ordinal", "depth")
    before = Window.partitionBy("uniform_resource_id").orderBy("section_ordinal").rowsBetween(
        Window.unboundedPreceding, -1)
    last = [F.max(F.when(F.col("depth") == k, F.col("section_ordinal"))).over(before) for k in range(1, 7)]
    secs = secs.select("uniform_resource_id", "section_ordinal", F.greatest(
        *[F.when(F.col("depth") > k, last[k - 1]) for k in range(1, 7)]).alias("parent_ordinal"))
    return (out.join(secs, ["uniform_resource_id", "section_ordinal"], "left")
            .withColumn("parent_ordinal", F.when(F.col("kind") == "section", F.col("parent_ordinal")))
            .drop("node_no"))
