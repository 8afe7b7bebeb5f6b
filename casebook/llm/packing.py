"""Pack documents into training sequences of a fixed number of tokens.

Vector best fit: a sequence has room for tokens, for documents and for attention
cost (the sum of squared piece lengths). Pieces are taken from the largest to the
smallest. Each goes to the sequence where, under every one of these limits, the
weighted norm of what stays free is smallest; only if none has room, a new
sequence is opened.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.pieces import encoded, tokenizer_ids
from casebook.session import durable

#: Pieces packed together; each such group wastes at most about one sequence.
PIECES_A_TASK = 200_000


@dataclass(frozen=True)
class Room:
    """What a sequence can hold. Without a limit of its own, the number of
    documents and the attention cost are bounded by the tokens alone."""

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2], np.int64)


def best_fit(lengths: np.ndarray, room: Room) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece. Pieces of no tokens take a
    document's place only. A piece that no empty sequence can hold raises."""
    limits, weights = room.limits(), np.array(room.weights)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    sizes, counts = np.unique(lengths, return_counts=True)
    free = np.zeros((3, 0), np.int64)     # of the sequences that are still open
    name = np.zeros(0, np.int64)
    opened, done = 0, 0
    for size, count in zip(sizes[::-1].tolist(), counts[::-1].tolist(), strict=True):
        need = np.array([size, 1, size * size], np.int64)
        if (need > limits).any():
            raise ValueError(f"a piece of {size} tokens does not fit an empty sequence")
        per = np.maximum(need, 1)[:, None]
        items = order[done:done + count]
        done += count
        if free.shape[1]:
            keep = (free >= need[:, None]).all(0)   # later pieces are smaller, but a full one stays full
            fits = np.where(keep, (free // per)[0 if size else 1:].min(0), 0)
            at = np.flatnonzero(fits)
            norm = (weights[:, None] * ((free[:, at] - need[:, None]) / limits[:, None]) ** 2).sum(0)
            if len(at) > count:
                near = np.argpartition(norm, count - 1)[:count]
                at, norm = at[near], norm[near]
            at = at[np.lexsort((name[at], norm))]
            upto = np.minimum(np.cumsum(fits[at]), count)
            here = np.diff(upto, prepend=0)
            at, here = at[here > 0], here[here > 0]
            placed = int(here.sum())
            nth = np.arange(placed) - np.repeat(np.cumsum(here) - here, here)
            which = np.repeat(at, here)
            sequence[items[:placed]] = name[which]
            offset[items[:placed]] = limits[0] - free[0, which] + nth * size
            free[:, at] -= need[:, None] * here
            items = items[placed:]
        if len(items):
            each = int((limits // per[:, 0])[0 if size else 1:].min())
            new = -(-len(items) // each)
            nth = np.arange(len(items))
            sequence[items], offset[items] = opened + nth // each, nth % each * size
            held = np.full(new, each, np.int64)
            held[-1] = len(items) - each * (new - 1)
            free = np.concatenate([free, limits[:, None] - need[:, None] * held], 1)
            name = np.concatenate([name, opened + np.arange(new)])
            opened += new
        still = (free[1] > 0) & (free[0] > 0)
        if still.sum() < 0.8 * len(still):
            free, name = free[:, still], name[still]
    return sequence, offset


def _cut(model: str, end_id: int | None, tokens: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = tokenizer_ids(model)
        for batch in batches:
            for row, end, flat, offsets in encoded(batch.column(1), pieces):
                if end_id is not None:
                    flat = np.insert(flat, offsets[1:], end_id)
                    offsets = offsets + np.arange(len(offsets))
                n = np.diff(offsets)
                parts = np.maximum(1, -(-n // tokens))
                doc = np.repeat(np.arange(len(n)), parts)
                part = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
                first = n - (parts - 1) * tokens     # only the first piece may be shorter
                start = np.where(part == 0, 0, first[doc] + (part - 1) * tokens)
                length = np.where(part == 0, first[doc], tokens)
                raw, at = memoryview(flat.astype("<u4").tobytes()), 4 * (offsets[doc] + start)
                crc = [zlib.crc32(raw[a:b]) for a, b in zip(at.tolist(), (at + 4 * length).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row).take(pa.array(doc)), pa.array(part, pa.int32()),
                     pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
    return cut


def _packer(room: Room) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not sum(map(len, held)):
            return
        table = pa.Table.from_batches(held)
        sequence, offset = best_fit(table["length"].to_numpy(), room)
        sequence += TaskContext.get().partitionId() << 40
        table = table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from table.combine_chunks().to_batches(max_chunksize=20_000)
    return pack


def pack_documents(docs: DataFrame, model: str, *, room: Room = Room(), end_id: int | None = None,
                   id_col: str = "doc_id", text_col: str = "text",
                   pieces_a_task: int = PIECES_A_TASK) -> DataFrame:
    """Pack every whole document into as few sequences as best fit finds.

    One row per piece: doc_id, piece (from 0), start (ids of the document before
    it), length, ids_crc32, sequence_id and offset in the sequence. Only a document
    longer than a sequence is cut; its first piece may be short, the others fill a
    sequence each. A null or empty text has the end id alone, or without one a
    piece of length 0. Rows that repeat an id are packed like any others, and an
    empty table gives no rows. Groups of about `pieces_a_task` pieces are packed
    independently, so no task grows with the corpus."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    # Kept, as the number of groups follows from the number of pieces.
    pieces = durable(rows.mapInArrow(_cut(model, end_id, room.tokens), schema))
    groups = -(-pieces.count() // pieces_a_task)
    return pieces.repartition(max(1, groups)).mapInArrow(_packer(room), schema + ", sequence_id long, offset long")
