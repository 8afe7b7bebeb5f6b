"""Compressed token-id files of a corpus, in document order.

A store is a Parquet table of blocks. A block holds the ids of whole documents,
coded by `range_coder`, with the documents' ids and lengths beside them, so any
block can be read alone and Spark's own readers and writers handle the files:
a lost task is written again and a half-written one never shows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.llm.pieces import encoded, tokenizer_ids
from casebook.llm.range_coder import decode_block, encode_block

#: Ids after which a block is closed; a longer document makes a longer block.
BLOCK_IDS = 1 << 21

_BLOCKS = ("part int, block int, ids_before long, n_ids long, doc_ids array<long>, lengths array<long>, ids binary")


def _block_writer(model: str, vocab: int, end_id: int | None, block_ids: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, part = tokenizer_ids(model), TaskContext.get().partitionId()
        ids: list[np.ndarray] = []
        docs: list[int | None] = []
        lengths: list[int] = []
        held, before, block = 0, 0, 0

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([before]),
                pa.array([held]), pa.array([docs], pa.list_(pa.int64())),
                pa.array([lengths], pa.list_(pa.int64())),
                pa.array([encode_block(np.concatenate(ids), vocab)], pa.binary())],
                ["part", "block", "ids_before", "n_ids", "doc_ids", "lengths", "ids"])

        for batch in batches:
            names = batch.column(0).to_pylist()
            for row, end, flat, offsets in encoded(batch.column(1), pieces):
                if end_id is not None:
                    flat = np.insert(flat, offsets[1:], end_id)
                    offsets = offsets + np.arange(len(offsets))
                ids.append(flat.astype(np.uint32))
                docs += names[row:end]
                lengths += np.diff(offsets).tolist()
                held += len(flat)
                if held >= block_ids:
                    yield close()
                    before, block, held = before + held, block + 1, 0
                    ids, docs, lengths = [], [], []
        if docs:
            yield close()

    return write


def write_token_files(docs: DataFrame, path: str, model: str, *, vocab: int, end_id: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Encode every whole text and write its ids to `path`, in ascending id order.

    `model` is the text of a tokenizers JSON file, `vocab` a bound above all ids,
    `end_id` is appended to each document if given. A null text has no ids of
    its own, null document ids come first, rows that share an id stand side by
    side in the order of their texts, and an empty table gives an empty store."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_block_writer(model, vocab, end_id, block_ids), _BLOCKS)
     .write.option("compression", "none").parquet(path))


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode_block(row["ids"])
            length = np.array(row["lengths"], np.int64)
            ends = np.cumsum(length)
            for a in range(0, len(length), 4096):
                b = min(a + 4096, len(length))
                first, last = ends[a] - length[a], ends[b - 1]
                offsets = np.concatenate(([0], ends[a:b] - first)) * 4
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"][a:b], pa.int64()),
                    pa.array(row["start"] + ends[a:b] - length[a:b]),
                    pa.LargeBinaryArray.from_buffers(pa.large_binary(), b - a, [
                        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(ids[first:last])]).cast(pa.binary())],
                    ["doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: doc_id, start (ids of all documents before it) and
    ids (binary, little-endian unsigned 32-bit). A damaged block raises an error."""
    blocks = spark.read.parquet(path)
    # One row for each task that wrote, so the running total is a small window
    # and its broadcast has a bounded size.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    placed = blocks.join(F.broadcast(parts), "part").select(
        (F.col("part_start") + F.col("ids_before")).alias("start"), "doc_ids", "lengths", "ids")
    return placed.mapInArrow(_read_blocks, "doc_id long, start long, ids binary")
