"""Near duplicates: an n-gram Jaccard join by MinHash banding.

1. Texts are sketched: every run of `n` words is hashed, and the smallest value
   under each of a few hundred hash functions is kept. Rows of such values form
   bands; two texts with Jaccard similarity s share a band of r rows with
   probability s^r. Bands and rows follow from the recall wanted at the threshold.
2. Texts with the same runs of words are represented by one of them. Texts that share
   bands are put into blocks of a bounded size, near ones together.
3. The full sets of word runs are compared, all pairs at once as a matrix product: in
   each block, and between two blocks only where some band has texts of both. So the
   work grows with the candidate pairs, no task holds more than two blocks, and only
   counts leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.components import connected_components
from casebook.llm.textbytes import FOLDED, chunks, mix, span_hashes, word_spans
from casebook.session import durable, stored

#: Most texts in a block, and most bytes (one longer text is a block of its own).
BLOCK, BLOCK_BYTES = 512, 1 << 24
_SLAB = 4096


def band_plan(threshold: float, recall: float, longest: int = 128) -> tuple[int, int]:
    """(bands, rows): the most selective plan of at most `longest` hash functions
    that finds a pair at the threshold with probability `recall` or more."""
    plans = [(math.ceil(math.log(1 - recall) / math.log1p(-threshold ** r)), r)
             for r in range(1, longest + 1) if threshold ** r > 1e-9]
    return max((p for p in plans if p[0] * p[1] <= longest), key=lambda p: p[1])


def word_runs(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `n` words, A-Z folded, and the offsets of each text's
    first run. A text with fewer words has one run of all of them, or none."""
    starts, ends = word_spans(data, offsets, characters=True)
    words = span_hashes(data, starts, ends, FOLDED)
    first = np.searchsorted(starts, offsets)
    count = np.diff(first)
    runs = np.maximum(count - n + 1, (count > 0).astype(int))
    at = np.concatenate(([0], np.cumsum(runs)))
    begin = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], runs)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    short = np.repeat(np.minimum(count, n), runs)
    total = np.zeros(len(begin), np.uint64)
    for j in range(n):
        part = padded[begin + j]
        if j:
            part = np.where(j < short, part, np.uint64(0))
        total = total * np.uint64(0x9E3779B97F4A7C15) + part
    return mix(total), at


def _sketcher(n: int, bands: int, rows: int) -> Callable:
    factors = np.random.default_rng(20240229).integers(1, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    number = np.arange(bands, dtype=np.uint64)      # so that bands of different numbers differ

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in chunks(batch.column(1), max_bytes=1 << 19):
                runs, at = word_runs(data, offsets, n)
                some = np.flatnonzero(np.diff(at))
                band = np.zeros((len(at) - 1, bands), np.uint64)
                sums = np.zeros((2, len(at) - 1), np.uint64)
                if len(some):
                    first = at[some]
                    scaled = np.empty_like(runs)
                    for k, factor in enumerate(factors):
                        np.multiply(runs, factor, out=scaled)
                        least = np.minimum.reduceat(scaled, first)
                        band[some, k // rows] = band[some, k // rows] * np.uint64(0x9E3779B97F4A7C15) + least
                    # Sums over all runs name the text's collection of runs.
                    sums[0, some] = np.add.reduceat(runs, first)
                    sums[1, some] = np.add.reduceat(mix(runs), first)
                lengths = np.where(np.diff(at) > 0, bands, 0)
                flat = mix(band[np.diff(at) > 0] + number).view(np.int64).ravel()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(sums[0].view(np.int64)),
                     pa.array(sums[1].view(np.int64)), pa.array(np.diff(offsets)),
                     pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32), pa.array(flat))],
                    ["doc_id", "set1", "set2", "bytes", "bands"])
    return run


def shared_runs(rows: np.ndarray, runs: np.ndarray, texts: int) -> np.ndarray:
    """(texts, texts) numbers of distinct runs that two texts have in common."""
    code, distinct = pd.factorize(runs)
    pair = np.unique(code.astype(np.int64) * texts + rows)
    code, rows = pair // texts, pair % texts
    common = np.zeros((texts, texts), np.float32)
    common[np.diag_indices(texts)] = np.bincount(rows, minlength=texts)
    often = np.bincount(code, minlength=len(distinct))[code] > 1    # others add to the diagonal only
    code, rows = np.unique(code[often], return_inverse=True)[1], rows[often]
    own = np.bincount(rows, minlength=texts)
    matrix = np.zeros((texts, min(_SLAB, int(code[-1]) + 1 if len(code) else 0)), np.float32)
    for slab in range(0, int(code[-1]) + 1 if len(code) else 0, _SLAB):
        a, b = np.searchsorted(code, (slab, slab + _SLAB))
        matrix[rows[a:b], code[a:b] - slab] = 1
        common += matrix @ matrix.T
        matrix[rows[a:b], code[a:b] - slab] = 0
    common[np.diag_indices(texts)] -= own
    return common


def _compare(n: int, threshold: float) -> Callable:
    def links(group: list[tuple]) -> Iterator[tuple[int, int, int]]:
        """(text, smallest text it is tied to here, links) of one block or pair of blocks."""
        ids, copies, side, texts = (list(x) for x in zip(*group, strict=True))
        rows, runs, before = [], [], 0
        for _, _, data, offsets in chunks(pa.array(texts, pa.string()), max_bytes=1 << 19):
            found, at = word_runs(data, offsets, n)
            runs.append(found)
            rows.append(np.repeat(np.arange(len(at) - 1) + before, np.diff(at)))
            before += len(at) - 1
        common = shared_runs(np.concatenate(rows), np.concatenate(runs), len(ids))
        size = common.diagonal()
        linked = common >= threshold * (size[:, None] + size[None, :] - common) - 1e-4
        np.fill_diagonal(linked, False)
        side, ids = np.array(side), np.array(ids, np.int64)
        if side.any():
            linked &= side[:, None] != side[None, :]       # pairs within a block are counted on their own
        count = linked @ np.array(copies, np.int64)
        root = ids.copy()
        while True:
            least = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(1))
            if (least == root).all():
                break
            root = least
        return zip(ids.tolist(), root.tolist(), count.tolist(), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group = None, []
        out: list[tuple] = []

        def packed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], ["id", "root", "links"])
            out.clear()
            return batch

        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            for left, right, block, id_, copies, text in zip(*columns, strict=True):
                if key != (left, right):
                    if group:
                        out += links(group)
                    key, group = (left, right), []
                if not group or group[-1][0] != id_ or group[-1][3] != text:     # a repeated row counts as a copy
                    group.append((id_, copies, int(left != right and block == right), text))
                if len(out) > 20_000:
                    yield packed()
        if group:
            out += links(group)
        if out:
            yield packed()
    return run


def _shared_bands(ones: DataFrame) -> DataFrame:
    """(id, bands) of every text that shares a band; `bands` holds each band it shares
    (value) and the smallest text with that band (hub)."""
    banded = ones.filter("id IS NOT NULL").select("id", F.explode("bands").alias("value"))
    hubs = banded.groupBy("value").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return durable(banded.join(hubs, "value").groupBy("id").agg(F.collect_list(F.struct("hub", "value")).alias("bands")))


def _blocks(shared: DataFrame, ones: DataFrame, block: int) -> DataFrame:
    """(id, copies, apart, block) of every text in `shared`.

    Texts that are tied to each other in any way form one block if they fit. Else they
    are `apart`: a text goes with the one that most of its bands lead to, in two steps, so
    that near texts meet although far ones hang on to them. What such groups leave free
    in a block is filled with others, as every further block costs comparisons."""
    ties = shared.select(F.col("id").alias("a"), F.explode("bands.hub").alias("b"))
    members = connected_components(ties).join(ones.select("id", "copies", "bytes"), "id")
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / block, F.sum("bytes") / BLOCK_BYTES)).cast("int").alias("parts")
    large = members.groupBy("component").agg(parts).filter("parts > 1")
    members = durable(members.join(large, "component", "left"))
    most = F.expr("~array_max(transform(bands.hub, h -> struct(size(filter(bands.hub, g -> g = h)) AS n, ~h AS other))).other")
    near = members.filter("parts IS NOT NULL").select("id").join(shared, "id").select("id", most.alias("near"))
    near = durable(near)
    next_ = near.select(F.col("id").alias("near"), F.col("near").alias("next"))
    near = near.join(next_, "near", "left").select("id", F.coalesce("next", "near").alias("near"))
    group = F.xxhash64("component", F.pmod(F.xxhash64("near"), F.col("parts")))
    members = members.join(near, "id", "left").select("id", "copies", "bytes", F.isnotnull("parts").alias("apart"),
                                                      F.when(F.isnull("parts"), F.col("component")).otherwise(group).alias("group"))
    large = members.filter("apart").groupBy("group").agg(parts).filter("parts > 1")
    part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    return durable(members.join(large, "group", "left").select("id", "copies", "apart", F.xxhash64("apart", "group", part).alias("block")))


def _comparisons(shared: DataFrame, placed: DataFrame) -> DataFrame:
    """(left, right, block, id, copies): the texts of every block, and of every two blocks
    that have a band in common."""
    met = placed.filter("apart").select("id", "block").join(shared, "id").select(F.explode("bands.value").alias("value"), "block").distinct()
    across = (met.withColumnRenamed("block", "left").join(met.withColumnRenamed("block", "right"), "value")
              .filter(F.col("left") < F.col("right")).select("left", "right").distinct())
    across = durable(across)
    texts = placed.select("id", "copies", "block")
    return (texts.select(F.col("block").alias("left"), F.col("block").alias("right"), "block", "id", "copies")
            .unionByName(across.join(texts.withColumn("left", F.col("block")), "left"))
            .unionByName(across.join(texts.withColumn("right", F.col("block")), "right")))


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The `rows` whose `id` is among the distinct `ids`, and about one in sixteen others.

    Each id is marked in bitmaps of two bytes an id, which are small enough to go to every
    task. So a join to a few of many texts need not move the others."""
    slot = F.pmod(F.xxhash64("id"), F.lit(16 * max(ids.count(), 1)))
    marks = (ids.select(F.bitmap_bucket_number(slot).alias("part"), F.bitmap_bit_position(slot).alias("bit"))
             .repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("marks")))
    bit = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    marked = (F.bitmap_bucket_number(slot) == F.col("part")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    return rows.join(F.broadcast(marks), marked, "left_semi")


def near_duplicates(docs: DataFrame, *, n: int = 5, threshold: float = 0.8, recall: float = 0.999,
                    id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """Join every text to those whose sets of `n`-word runs have a Jaccard
    similarity of `threshold` or more.

    One row per input row: doc_id, class_id (the smallest id that can be reached
    over links, its own if there is none), n_links (rows that it is linked to) and
    class_size. Words are what stands between punctuation and white space, A-Z folded;
    in scripts without blanks between words, such as Chinese or Thai, each character
    is a word. A shorter text has one run of all its words. Texts with the same runs are linked. A null text, or
    one without words, has no links. `doc_id` names a row: rows that repeat an id
    count as copies if their texts agree, else they share a class. A row with a null id is linked to
    rows with the same word runs only. An empty table gives no rows."""
    bands, rows = band_plan(threshold, recall)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = durable(texts.mapInArrow(_sketcher(n, bands, rows), "doc_id long, set1 long, set2 long, bytes long, bands array<long>"))
    sets = ["set1", "set2"]
    worded = sketches.filter("size(bands) > 0")
    ones = durable(worded.groupBy(*sets).agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"),
                                             F.max("bytes").alias("bytes"), F.first("bands").alias("bands")))
    shared = _shared_bands(ones)
    blocks = _blocks(shared, ones, block)
    # Stored, so that texts need not be shuffled at all to find a few candidates among them.
    placed = stored(_comparisons(shared, blocks))
    candidates = likely_among(texts.withColumnRenamed("doc_id", "id"), blocks.select("id"))
    found = durable(placed.join(candidates, "id")
                    .select("left", "right", "block", "id", "copies", "text")
                    .repartition("left", "right").sortWithinPartitions("left", "right", "id")
                    .mapInArrow(_compare(n, threshold), "id long, root long, links long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = (ones.join(links, "id", "left").join(classes, "id", "left")
             .select(*sets, F.coalesce("component", "id").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "copies"))
    sizes = named.groupBy("class_id").agg(F.sum("copies").alias("class_size"))
    own = F.size("bands") > 0
    return (sketches.join(named.join(sizes, "class_id").drop("copies"), sets, "left")
            .select("doc_id", F.when(own, F.coalesce("class_id", "doc_id")).otherwise(F.col("doc_id")).alias("class_id"),
                    F.when(own, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
                    F.when(own, F.coalesce("class_size", F.lit(1))).otherwise(1).cast("long").alias("class_size")))
