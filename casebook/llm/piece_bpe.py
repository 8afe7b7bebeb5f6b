"""Byte-level BPE through the sentencepiece library, without training a model.

A list of byte strings with merge ranks is written out as a sentencepiece BPE
model: every byte string becomes a piece of one printable character per byte, its
score is the negative rank, and normalisation is switched off. The library then
merges in rank order within each pre-token, and ids turn back into bytes through
the inverse of the same mapping.
"""

from __future__ import annotations

import base64
import functools
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.pieces import SPLIT_PATTERN, PieceIds, byte_symbols, encoded


def read_ranks(ranks: str) -> list[bytes]:
    """Byte strings by rank from lines of base64 text and rank."""
    pairs = [line.split() for line in ranks.splitlines() if line.strip()]
    out = [b""] * len(pairs)
    for text, rank in pairs:
        out[int(rank)] = base64.b64decode(text)
    return out


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: text or message, integer, or 32-bit float."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def model_proto(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks of `pieces`."""
    normal, unknown, bpe = 1, 2, 2
    symbols = byte_symbols()
    out = [_field(1, _field(1, "".join([symbols[b] for b in piece]).encode()) + _field(2, -float(rank))
                  + _field(3, normal)) for rank, piece in enumerate(pieces)]
    out.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = (_field(3, bpe) + _field(4, len(pieces) + 1) + _field(40, len(pieces))
               + b"".join(_field(n, (1 << 64) - 1) for n in (41, 42, 43)))     # no start, end or padding piece
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(out) + _field(2, trainer) + _field(3, normalizer)


@functools.lru_cache(maxsize=2)
def piece_codec(ranks: str) -> tuple[PieceIds, list[bytes]]:
    """Encoder of whole texts and the byte string of every id."""
    import regex
    from sentencepiece import SentencePieceProcessor
    pieces = read_ranks(ranks)
    model = SentencePieceProcessor(model_proto=model_proto(pieces))
    rank_of = {piece: rank for rank, piece in enumerate(pieces)}
    symbols, split = dict(enumerate(byte_symbols())), regex.compile(SPLIT_PATTERN)

    def of_piece(piece: bytes) -> list[int]:
        rank = rank_of.get(piece)       # a pre-token that is a piece itself is never merged anew
        return [rank] if rank is not None else model.encode(piece.decode("latin-1").translate(symbols))

    def of_text(text: str) -> list[int]:
        return [i for part in split.findall(text) for i in of_piece(part.encode())]

    return PieceIds(of_piece, of_text), pieces


def _round_trip(ranks: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, pieces = piece_codec(ranks)
        for batch in batches:
            for row, end, ids, offsets in encoded(batch.column(1), codec):
                raw, known, at = ids.tobytes(), pieces.__getitem__, offsets.tolist()
                bounds = list(zip(at[:-1], at[1:], strict=True))
                listed = ids.tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row),
                     pa.array([raw[4 * a:4 * b] for a, b in bounds], pa.binary()),
                     pa.array([b"".join(map(known, listed[a:b])) for a, b in bounds], pa.binary())],
                    ["doc_id", "ids", "decoded"])
    return run


def encode_and_decode(docs: DataFrame, ranks: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, and the bytes that the ids stand for.

    `ranks` is the text of a rank file. One row per input row: doc_id, ids (binary,
    little-endian unsigned 32-bit) and decoded (binary). A null or empty text has
    no ids; repeated rows are encoded alike, and an empty table gives no rows."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_round_trip(ranks), "doc_id long, ids binary, decoded binary")
