"""Shards of near equal size by k-d tree partitioning of document metadata.

The tree splits the documents at a weighted median along the dimension in which
they spread most, again and again, until every leaf is one shard. Documents of one
language, source and size thus meet in few shards. Medians are found by counting
bytes in ever finer ranges, so only counts reach the driver.

Documents with equal texts are one point of the tree and stay together. A point
too heavy for a median to fall beside it is placed first, in the emptiest shard,
and the splits then fill up the rest; one too heavy for a shard is cut into slices.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.operators.ranking import rank_within
from casebook.session import durable

_STEPS = 4096           # ranges counted at once for a median
_PLACE, _TIE = 20, 40   # bits of a coordinate, and of the text digest that breaks ties
#: Points above this share of a shard are placed before the tree is built.
_HEAVY = 1 / 32


@dataclass
class _Node:
    first: int          # shards first .. last - 1
    last: int
    axis: int = 0
    cut: int = 0
    low: _Node | None = None
    high: _Node | None = None

    def sql(self) -> str:
        """SQL text that gives the first shard of the open node of a point."""
        if self.low is None:
            return str(self.first)
        return f"CASE WHEN k{self.axis} < {self.cut} THEN {self.low.sql()} ELSE {self.high.sql()} END"


def coordinate(df: DataFrame, name: str) -> Column:
    """Place of a metadata value on a scale from 0 to 2^20: numbers by their
    logarithm, other values by a hash, which keeps equal ones together; null is 0."""
    kind = dict(df.dtypes)[name]
    if kind.startswith(("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")):
        x = F.greatest(F.coalesce(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0))
        return F.least(F.log2(F.nanvl(x, F.lit(0.0)) + 1) * ((1 << _PLACE) / 64), F.lit((1 << _PLACE) - 1.0)).cast("long")
    return F.when(F.col(name).isNull(), 0).otherwise(F.pmod(F.xxhash64(name), F.lit(1 << _PLACE)))


def _medians(points: DataFrame, nodes: list[_Node], room: list[float]) -> None:
    """Choose the axis and the cut of every node in `nodes`."""
    axes = [c for c in points.columns if c.startswith("k")]
    spread = {r["node"]: r for r in points.groupBy("node").agg(
        *[(F.shiftright(F.max(a), _TIE) - F.shiftright(F.min(a), _TIE)).alias(a) for a in axes],
        F.sum("bytes").alias("bytes")).collect()}
    search = {}
    for n in nodes:
        r = spread.get(n.first)
        middle = (n.first + n.last) // 2
        n.axis = max(range(len(axes)), key=lambda i: r[f"k{i}"]) if r else 0
        left, total = sum(room[n.first:middle]), sum(room[n.first:n.last])
        share = left / total if total else 0.5
        if r:
            search[n.first] = [n, 0, 1 << (_PLACE + _TIE), r["bytes"] * share]      # node, range, bytes still to find
    while search:
        case = lambda f: "CASE node " + " ".join(f"WHEN {k} THEN {f(v)}" for k, v in search.items()) + " END"
        width = lambda v: -(-(v[2] - v[1]) // _STEPS)
        place = f"({case(lambda v: f'k{v[0].axis}')} - {case(lambda v: v[1])})"
        bins = (points.filter(F.col("node").isin(list(search))).withColumn("place", F.expr(place))
                .filter(F.expr(f"place >= 0 AND place < {case(lambda v: v[2] - v[1])}"))
                .groupBy("node", F.expr(f"place div {case(width)}").alias("bin"))
                .agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n")).orderBy("node", "bin").collect())
        for k, v in list(search.items()):
            n, low, high, want = v
            step = width(v)
            n.cut = low
            for b in (b for b in bins if b["node"] == k):
                if b["bytes"] <= want:
                    want -= b["bytes"]
                    n.cut = low + (b["bin"] + 1) * step
                    continue
                start = low + b["bin"] * step
                if step == 1 or b["n"] == 1:        # one point: it goes to the nearer side
                    n.cut = start if want < b["bytes"] / 2 else start + step
                    del search[k]
                else:
                    search[k] = [n, start, min(start + step, high), want]
                break
            else:
                del search[k]


def assign_shards(docs: DataFrame, shards: int | None = None, *, target_bytes: int | None = None,
                  dimensions: tuple[str, ...] = ("lang", "source", "n_chars"), overhead: int = 8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into one of `shards` shards (or as many as `target_bytes`
    needs) of near equal size.

    One row per input row: doc_id, size (UTF-8 bytes of the text plus `overhead`;
    a null text has none), text_crc32, shard and slot, the place in the shard in the
    order of ids. Null metadata has a place of its own; dimensions that the table
    lacks are left out. Rows that repeat an id share a shard if their texts agree
    and have a slot each. An empty table gives no rows."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    axes = [d for d in dimensions if d in docs.columns]
    rows = durable(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("digest"),
        *[coordinate(docs, d).alias(f"x{i}") for i, d in enumerate(axes)]))
    key = ["digest", "text_crc32", "size"]
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, math.ceil(total / (target_bytes or 1 << 28)))
    target = max(1.0, total / shards)
    groups = rows.groupBy(*key).agg(
        F.sum("size").alias("bytes"),
        F.min(F.struct("doc_id", *[f"x{i}" for i in range(len(axes))])).alias("m"))
    # Only groups larger than a shard are cut. There are fewer than shards, so they fit a broadcast.
    sliced = groups.filter(F.col("bytes") > target).select(
        *key, F.ceil(F.col("bytes") / (target * _HEAVY * 4)).cast("int").alias("slices"))
    rows = (rows.join(F.broadcast(sliced), key, "left").withColumn(
        "slice", F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("slices")), F.lit(0)).cast("int")))
    tie = F.shiftrightunsigned(F.xxhash64("digest", "slice"), 64 - _TIE)
    points = durable(rows.groupBy(*key, "slice").agg(
        F.sum("size").alias("bytes"),
        F.min(F.struct("doc_id", *[f"x{i}" for i in range(len(axes))])).alias("m"))
        .select(*key, "slice", "bytes", *[
            (F.shiftleft(F.col("m")[f"x{i}"], _TIE) + tie).alias(f"k{i}") for i in range(len(axes))]
            or [F.shiftrightunsigned(F.xxhash64("digest", "slice"), 64 - _PLACE - _TIE).alias("k0")]))
    heavy_at = target * _HEAVY
    load, placed = [0.0] * shards, []
    # At most shards / _HEAVY points are this heavy.
    for r in points.filter(F.col("bytes") > heavy_at).orderBy(F.desc("bytes"), *key, "slice").select(
            *key, "slice", "bytes").collect():
        at = min(range(shards), key=load.__getitem__)
        load[at] += r["bytes"]
        placed.append((*(r[c] for c in key), r["slice"], at))
    room = [max(0.0, target - x) for x in load]
    light = points.filter(F.col("bytes") <= heavy_at)
    root = _Node(0, shards)
    level = [root] if shards > 1 else []
    while level:
        _medians(light.withColumn("node", F.expr(root.sql())), level, room)
        for n in level:
            middle = (n.first + n.last) // 2
            n.low, n.high = _Node(n.first, middle), _Node(middle, n.last)
        level = [m for n in level for m in (n.low, n.high) if m.last - m.first > 1]
    schema = ", ".join(f"{c} long" for c in key) + ", slice int, shard int"
    heavy = docs.sparkSession.createDataFrame(placed, schema)
    where = light.select(*key, "slice", F.expr(root.sql()).alias("shard")).unionByName(heavy)
    found = rows.join(where, [*key, "slice"]).select("doc_id", "size", "text_crc32", "digest", "shard")
    ranked = rank_within(found, ["shard"], [F.col("doc_id"), F.col("digest")], name="slot")
    return ranked.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).cast("long").alias("slot"))
