"""Hashed counts of short byte runs, the features of the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from casebook.llm.textbytes import chunks

#: Texts whose counts are held at once.
ROWS = 256


def run_counts(data: np.ndarray, offsets: np.ndarray, dims: int, orders: tuple[int, ...],
               table: np.ndarray | None = None) -> np.ndarray:
    """(texts, dims) counts of runs of `orders` bytes; `dims` is a power of two.
    `table` maps every byte before it is counted. Runs never span two texts."""
    rows, n = len(offsets) - 1, len(data)
    codes = (data if table is None else table[data]).astype(np.uint32)
    row = np.repeat(np.arange(rows, dtype=np.int32) * dims, np.diff(offsets))
    shift = np.uint32(32 - int(dims).bit_length() + 1)
    total = np.zeros(rows * dims + 1, np.int64)
    filled = offsets[1:][np.diff(offsets) > 0]
    run = codes
    for order in range(1, max(orders) + 1):
        if order > 1:
            run = run << np.uint32(8)
            run[:n - order + 1] |= codes[order - 1:]
        if order in orders and n:
            slot = row + ((run * np.uint32(2654435761) + np.uint32(order * 40503)) * np.uint32(2246822519) >> shift).astype(np.int32)
            for back in range(1, order):
                at = filled - back
                slot[at[at >= 0]] = rows * dims     # these runs would reach into the next text
            total += np.bincount(slot, minlength=len(total))
    return total[:-1].reshape(rows, dims)


def root_shares(counts: np.ndarray) -> np.ndarray:
    """Square roots of each text's shares: vectors of length 1, or 0 if empty."""
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    return chunks(texts, max_rows=ROWS)
