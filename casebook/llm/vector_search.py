"""Exact nearest vectors with a vector-approximation file.

Components are whole numbers. The file keeps, for every vector, one byte for each
component: the number of the cell that the component lies in. Cells bound every
inner product from both sides, so a scan over them leaves few vectors that can be
among the best. Their exact components are read in the order of their bounds until
no bound reaches the k-th best exact product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.session import durable

#: Queries that one scan of the file answers; their vectors are broadcast.
QUERIES_A_SCAN = 4096
_ROWS, _STEP = 2048, 8
_NONE = np.iinfo(np.int64).min


def _write_cells(width: int, shift: int, wide: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = np.zeros((len(batch), width), np.int64)
            values = batch.column(1)
            length = np.diff(values.offsets.to_numpy())
            flat[np.arange(width) < length[:, None]] = values.flatten().to_numpy(zero_copy_only=False)
            cells = (flat >> shift).astype(np.int8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r.tobytes() for r in cells], pa.binary()),
                 pa.array([r.tobytes() for r in flat.astype(wide)], pa.binary())], ["id", "cells", "exact"])
    return run


def _best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best (score, then smaller id) of every query."""
    order = np.lexsort((ids, -score, query))
    query, score, ids = query[order], score[order], ids[order]
    start = np.flatnonzero(np.diff(query, prepend=-1))
    nth = np.arange(len(query)) - np.repeat(start, np.diff(np.append(start, len(query))))
    return query[nth < k], score[nth < k], ids[nth < k]


def _scan(queries, k: int, width: int, shift: int, wide: str, floats: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, vectors = queries.value
        number = np.float64 if floats else np.int64     # float64 is exact as long as products stay below 2^53
        q = np.frombuffer(vectors, np.int64).reshape(len(names), width).astype(number)
        reach = (1 << shift) - 1
        above, below = np.maximum(q, 0).sum(1) * reach, np.maximum(-q, 0).sum(1) * reach
        found = tuple(np.zeros(0, np.int64) for _ in range(3))
        kth = np.full(len(names), _NONE).astype(number)      # k-th best exact product so far
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                ids = part.column(0).to_numpy()
                cells = np.frombuffer(b"".join(part.column(1).to_pylist()), np.int8).reshape(len(ids), width)
                product = q @ (cells.astype(number) * (1 << shift)).T
                own = names[:, None] == ids[None, :]
                low = np.where(own, _NONE, product - below[:, None])
                if len(ids) > k:
                    floor = np.maximum(kth, np.partition(low, -k, axis=1)[:, -k])
                else:
                    floor = kth
                product += above[:, None]
                query, row = np.nonzero((product >= floor[:, None]) & ~own)
                bound = product[query, row]
                order = np.lexsort((-bound, query))
                query, row, bound = query[order], row[order], bound[order]
                exact = part.column(2)
                while len(query):
                    start = np.flatnonzero(np.diff(query, prepend=-1))
                    nth = np.arange(len(query)) - np.repeat(start, np.diff(np.append(start, len(query))))
                    now = nth < max(k, _STEP)
                    rows, place = np.unique(row[now], return_inverse=True)
                    read = np.frombuffer(b"".join(exact.take(pa.array(rows)).to_pylist()), wide).reshape(len(rows), width)
                    score = np.einsum("ij,ij->i", q[query[now]], read.astype(number)[place]).astype(np.int64)
                    found = _best(*(np.concatenate(x) for x in zip(found, (query[now], score, ids[row[now]]), strict=True)), k)
                    full = np.flatnonzero(np.bincount(found[0], minlength=len(names)) == k)
                    last = np.searchsorted(found[0], full, "right") - 1
                    kth[full] = found[1][last]
                    rest = ~now & (bound >= kth[query])
                    query, row, bound = query[rest], row[rest], bound[rest]
        yield pa.RecordBatch.from_arrays([pa.array(names[found[0]]), pa.array(found[2]), pa.array(found[1])],
                                         ["query_id", "vec_id", "score"])
    return run


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5, *, id_col: str = "vec_id", vector_col: str = "vector",
                queries_a_scan: int = QUERIES_A_SCAN) -> DataFrame:
    """For each row of `vectors` that meets `is_query`, its `k` other rows with the
    greatest inner product (fewer, if there are fewer).

    Vectors are arrays of whole numbers. One row per find: query_id, rank (from 1),
    vec_id and score, ties going to the smaller id. A missing component at a
    vector's end counts as 0. Null vectors, vectors with a null component and null
    ids take no part; a table without vectors gives no rows. Rows that repeat an id
    are one vector if they are equal."""
    named = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<bigint>").alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    named = named.filter("id IS NOT NULL AND v IS NOT NULL AND NOT exists(v, x -> x IS NULL)").distinct()
    # Among equal vectors only the k + 1 smallest ids can be found by any query
    # (it may be one of them itself). Spark cuts each partition before the shuffle.
    turn = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    spark = vectors.sparkSession
    shape = named.agg(F.max(F.size("v")), F.max(F.expr("greatest(array_max(v), -array_min(v))"))).first()
    width, greatest = shape[0] or 0, int(shape[1] or 0)
    shift = max(0, greatest.bit_length() - 7)        # cell numbers then fit into a signed byte
    wide = np.min_scalar_type(-greatest - 1).name
    floats = greatest * greatest * max(width, 1) * 4 < 1 << 53
    kept = named.withColumn("turn", turn).filter(F.col("turn") <= k + 1).select("id", "v")
    file = durable(kept.mapInArrow(_write_cells(width, shift, wide), "id long, cells binary, exact binary"))
    asking = durable(named.filter("asks").select("id", "v"))
    scans = max(1, -(-asking.count() // queries_a_scan))
    results = []
    for scan in range(scans):
        rows = asking.filter(F.pmod(F.xxhash64("id"), F.lit(scans)) == scan).orderBy("id").toArrow()
        q = np.zeros((len(rows), width), np.int64)
        for i, v in enumerate(rows["v"].to_pylist()):
            q[i, :len(v)] = v
        held = spark.sparkContext.broadcast((rows["id"].to_numpy(), q.tobytes()))
        found = file.mapInArrow(_scan(held, k, width, shift, wide, floats), "query_id long, vec_id long, score long")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        results.append(durable(found.withColumn("rank", rank).filter(F.col("rank") <= k)
                               .select("query_id", "rank", "vec_id", "score")))
        held.destroy()
    return reduce(DataFrame.union, results)
