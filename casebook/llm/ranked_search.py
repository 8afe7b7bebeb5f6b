"""Ranked lexical search: the best documents for each of many queries, exactly.

An index block holds, for some thousand documents, where the queries' terms occur.
Each task scores its blocks term by term, the rarest term first. A document gets an
accumulator when the first of its terms comes up. As soon as the terms that are left
cannot lift a new document to the k-th best score known so far, no more accumulators
are made, and the rest, the frequent terms, only update the documents that have one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.llm.textbytes import FOLDED, chunks, span_hashes, word_spans
from casebook.session import durable, stored

#: Texts and bytes of text in one index block; one longer text is a block of its own.
BLOCK_DOCS, BLOCK_BYTES = 1 << 15, 1 << 23
#: Terms of queries that are searched in one scan.
TERMS_A_SCAN = 1 << 20

_BLOCK = ("doc_ids binary, lengths binary, with_terms long, all_terms long, terms array<int>, counts array<int>, "
          "docs binary, times binary")
_NO_ID = np.iinfo(np.int64).max


def _small(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in as few bytes as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _wide(raw: bytes, n: int) -> np.ndarray:
    return np.frombuffer(raw, f"u{len(raw) // n}" if n else "u1").astype(np.int64)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of every term of every text."""
    for batch in batches:
        for row, _, data, offsets in chunks(batch.column(1)):
            starts, ends = word_spans(data, offsets)
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner + row)),
                                              pa.array(span_hashes(data, starts, ends, FOLDED).view(np.int64))], ["item_id", "term"])


def _indexer(vocabulary, block_docs: int):
    """Index blocks over the terms in `vocabulary`, a broadcast of rising hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(vocabulary.value, np.uint64)
        ids, lengths, postings, docs, size = [], [], [], 0, 0

        def close() -> pa.RecordBatch:
            term, doc, times = (np.concatenate(x) for x in zip(*postings, strict=True))
            order = np.argsort(term, kind="stable")
            terms, counts = np.unique(term, return_counts=True)
            length = np.concatenate(lengths)
            return pa.RecordBatch.from_pylist([{
                "doc_ids": np.concatenate(ids).tobytes(), "lengths": _small(length), "with_terms": int((length > 0).sum()),
                "all_terms": int(length.sum()), "terms": terms.tolist(), "counts": counts.tolist(),
                "docs": _small(doc[order]), "times": _small(times[order])}],
                pa.schema([("doc_ids", pa.binary()), ("lengths", pa.binary()), ("with_terms", pa.int64()),
                           ("all_terms", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())),
                           ("docs", pa.binary()), ("times", pa.binary())]))

        for batch in batches:
            names = batch.column(0).fill_null(_NO_ID).to_numpy()
            for row, end, data, offsets in chunks(batch.column(1)):
                starts, ends = word_spans(data, offsets)
                length = np.diff(np.searchsorted(starts, offsets))
                hashes = span_hashes(data, starts, ends, FOLDED)
                term = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                asked = np.flatnonzero(known[term] == hashes)
                pair = term[asked] * (end - row) + np.repeat(np.arange(end - row), length)[asked]
                pair, times = np.unique(pair, return_counts=True)
                postings.append((pair // (end - row), pair % (end - row) + docs, times))
                ids.append(names[row:end])
                lengths.append(length)
                docs, size = docs + end - row, size + len(data)
                if docs >= block_docs or size >= BLOCK_BYTES:
                    yield close()
                    ids, lengths, postings, docs, size = [], [], [], 0, 0
        if docs:
            yield close()
    return run


def _ranker(queries, k: int, n_docs: int, n_terms: int):
    """The `k` best documents of a task's blocks for every query. `queries` is a
    broadcast of the terms' weights and, for each query, its terms (rarest first)
    and how often it has each."""
    def norms(length: np.ndarray) -> np.ndarray:
        if 25 * int(length.max(initial=0)) * n_docs < 1 << 63:
            return 75 + 25 * length * n_docs // n_terms
        return np.array([75 + 25 * n * n_docs // n_terms for n in length.tolist()], np.int64)

    def best(scores: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((names, -scores))[:k]
        return scores[order], names[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, asked = queries.value
        none = np.zeros(0, np.int64)
        found = [(none, none)] * len(asked)
        for batch in batches:
            for b in range(len(batch)):
                names, lengths, _, _, terms, counts, docs, times = (c[b].as_py() for c in batch.columns)
                names = np.frombuffer(names, np.int64)
                ends = np.cumsum(counts, dtype=np.int64)
                if not len(ends):
                    continue
                docs, times = _wide(docs, ends[-1]), _wide(times, ends[-1])
                norm = norms(_wide(lengths, len(names)))[docs]
                gain = np.repeat(weights[terms], counts) * (1_000_000_000 * times // (1000 * times + 12 * norm))
                starts = ends - counts
                most = np.maximum.reduceat(gain, starts)
                slot = np.full(len(weights), -1)
                slot[terms] = np.arange(len(terms))
                score = np.zeros(len(names), np.int64)
                for q, (own, often) in enumerate(asked):
                    here = slot[own]
                    here, often = here[here >= 0], often[here >= 0]
                    bounds = most[here] * often
                    left = np.append(np.cumsum(bounds[::-1])[::-1], 0)       # what the terms from each one on can add
                    floor = int(found[q][0][-1]) if len(found[q][0]) == k else 0
                    made, kept = [], None
                    for j, (t, n) in enumerate(zip(here.tolist(), often.tolist(), strict=True)):
                        at = docs[starts[t]:ends[t]]
                        if kept is None and left[j] < floor:
                            kept = np.unique(np.concatenate(made)) if made else none
                        if kept is None:
                            score[at] += gain[starts[t]:ends[t]] * n
                            made.append(at)
                            if left[j + 1] and left[0] - left[j + 1] > left[j + 1]:     # partial scores may exceed the rest
                                partial = score[np.unique(np.concatenate(made))]
                                if len(partial) >= k:
                                    floor = max(floor, int(np.partition(partial, -k)[-k]))
                        elif len(kept):
                            place = np.minimum(np.searchsorted(at, kept), len(at) - 1)
                            hit = at[place] == kept
                            score[kept[hit]] += gain[starts[t] + place[hit]] * n
                    if kept is None:
                        kept = np.unique(np.concatenate(made)) if made else none
                    total = score[kept]
                    score[kept] = 0
                    good = (total > 0) & (total >= floor)
                    if good.any():
                        found[q] = best(np.concatenate((found[q][0], total[good])), np.concatenate((found[q][1], names[kept[good]])))
        sizes = [len(scores) for scores, _ in found]
        ids = np.concatenate([n for _, n in found] or [none])
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(found), dtype=np.int32), sizes)), pa.array(ids, mask=ids == _NO_ID),
            pa.array(np.concatenate([s for s, _ in found] or [none]))], ["query", "doc_id", "score"])
    return run


def _search(texts: DataFrame, terms: DataFrame, k: int, block_docs: int) -> DataFrame:
    """`terms`: item_id, term and n, few enough for one scan."""
    spark = texts.sparkSession
    asked = terms.orderBy("item_id", "term").toArrow()
    hashes = asked["term"].to_numpy().view(np.uint64)
    known, term = np.unique(hashes, return_inverse=True)
    vocabulary = spark.sparkContext.broadcast(known.tobytes())
    index = stored(texts.mapInArrow(_indexer(vocabulary, block_docs), _BLOCK))
    n_docs, n_terms = (x or 0 for x in index.agg(F.sum("with_terms"), F.sum("all_terms")).first())
    often = index.select(F.inline(F.arrays_zip("terms", "counts"))).groupBy("terms").agg(F.sum("counts").alias("n")).toArrow()
    holding = np.zeros(len(known), np.int64)
    holding[often["terms"].to_numpy()] = often["n"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    item_ids, query = asked["item_id"].combine_chunks().dictionary_encode(null_encoding="encode"), []
    item_of = item_ids.indices.to_numpy()
    for i in range(len(item_ids.dictionary)):
        own = np.flatnonzero(item_of == i)
        own = own[np.argsort(holding[term[own]], kind="stable")]
        query.append((term[own], asked["n"].to_numpy()[own]))
    queries = spark.sparkContext.broadcast((weights, query))
    found = index.mapInArrow(_ranker(queries, k, n_docs, max(n_terms, 1)), "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = durable(found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))
    names = spark.createDataFrame(list(enumerate(item_ids.dictionary.to_pylist())), "query int, item_id long")
    return found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 20, *, id_col: str = "doc_id", item_col: str = "item_id",
                  text_col: str = "text", terms_a_scan: int = TERMS_A_SCAN,
                  block_docs: int = BLOCK_DOCS) -> DataFrame:
    """The `k` documents with the highest scores above 0 for each item, whose text is
    the query: item_id, rank (from 1), doc_id and score; ties go to the smaller id.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z lower-cased.
    A term that stands in df of N documents weighs w = floor(1000 ln((2N+2)/(2df+1))),
    N counting documents with terms. One with n terms, where all have L, and the term
    tf times, scores w * (10^9 tf div (1000 tf + 12 m)), m = 75 + 25 n N div L, for each
    time the item has the term. Null texts have no terms. Rows that repeat an item's id
    add their terms to it, unless they repeat its text too; rows that repeat a document's id are
    documents of their own; null ids rank last. Empty tables give no rows.

    Items are searched in as many scans as their terms need, so what is broadcast has
    a bounded size. Terms are compared by 64-bit hashes."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    terms = items.select(F.col(item_col).cast("long").alias("item_id"), F.col(text_col).alias("text")).distinct()
    terms = durable(terms.mapInArrow(_terms, "item_id long, term long").groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("n")))
    scans = max(1, -(-terms.count() // terms_a_scan))
    if terms.isEmpty():
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    part = F.pmod(F.xxhash64("item_id"), F.lit(scans))
    found = [_search(texts, rows, k, block_docs) for rows in (terms.filter(part == scan) for scan in range(scans)) if not rows.isEmpty()]
    return reduce(DataFrame.union, found)
