"""Byte-level BPE over whole texts, one library call per distinct piece.

A byte-level BPE tokenizer first splits a text into pieces (a word with the blank
before it, a number, a run of signs or of white space) and merges bytes only
within a piece. Most pieces of a corpus are repeats, so each distinct piece goes
to the tokenizer library once and its ids are remembered.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Callable, Iterator
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa

from casebook.llm.textbytes import chunks, span_hashes

#: How the tokenizer splits a text into pieces.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_SIGN, _LETTER, _NUMBER, _WHITE = 0, 1, 2, 3
_KIND = np.full(256, _SIGN, np.uint8)
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = _LETTER
_KIND[0x30:0x3A] = _NUMBER
_KIND[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = _WHITE
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: a
    printable Latin-1 character for itself, the others from U+0100 upwards."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(rest)) for b in range(256)]


def _places(data: np.ndarray, name: bytes) -> list[int]:
    raw, at, found = data.tobytes(), -1, []
    while (at := raw.find(name, at + 1)) >= 0:
        found.append(at)
    return found


def piece_starts(data: np.ndarray, offsets: np.ndarray, special: tuple[bytes, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """First bytes of the pieces that SPLIT_PATTERN finds; pieces fill a text.

    Holds for texts of ASCII and the Latin letters U+00C0 to U+00FF. A text with
    any other character, or with one of the `special` names, is left as one span, for
    the tokenizer to split by itself; the second result marks those spans."""
    n = len(data)
    kind = np.frombuffer(data.tobytes().translate(_KIND.tobytes()), np.uint8)
    white = kind == _WHITE
    text_start = np.zeros(n + 1, bool)
    text_start[offsets] = True
    start = text_start[:n].copy()
    change = (kind[1:] != kind[:-1]) & (data[:-1] != 0x20)
    start[1:] |= change & ~white[1:]
    start[1:] |= white[1:] & ~white[:-1]
    start[:-1] |= white[:-1] & ~white[1:] & ~text_start[1:n]
    quotes = np.flatnonzero(start & (data == 0x27))
    for q in quotes:
        stop = offsets[np.searchsorted(offsets, q, "right")]
        for c in _CONTRACTIONS:
            if data[q:min(q + len(c), stop)].tobytes() == c:
                start[q + 1] = False
                if q + len(c) < n:
                    start[q + len(c)] = True
                break
    latin = np.zeros(n, bool)
    latin[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    other = np.flatnonzero((data >= 0x80) & (data != 0xC3) & ~latin)
    other = np.concatenate([other, *(np.array(_places(data, name), np.int64) for name in special)])
    rows = np.unique(np.searchsorted(offsets, other, "right") - 1)
    for row in rows:
        start[offsets[row] + 1:offsets[row + 1]] = False
    starts = np.flatnonzero(start)
    return starts, np.isin(starts, offsets[rows])


class PieceIds:
    """Token ids of whole texts from the ids of one piece (given as bytes) and of
    one text that is not split yet, as texts with one of the `special` names are.

    Known pieces are in a hash table of arrays, which takes some 40 bytes a piece.
    It has `1 << bits` slots, or more for a chunk with many pieces, and starts anew
    when half of them are taken or it holds `pool` ids."""

    def __init__(self, of_piece: Callable[[bytes], list[int]], of_text: Callable[[str], list[int]],
                 bits: int = 21, pool: int = 1 << 23, special: tuple[bytes, ...] = ()):
        self.of_piece, self.of_text, self.least_bits, self.pool, self.special = of_piece, of_text, bits, pool, special
        self.clear()

    def clear(self, pieces: int = 0) -> None:
        """Forget all pieces and make room for at least `pieces` new ones."""
        self.bits = max(self.least_bits, (2 * pieces).bit_length())
        self.key = np.zeros(1 << self.bits, np.uint64)      # 0: free
        self.start, self.count = (np.zeros(1 << self.bits, np.int32) for _ in range(2))
        self.held, self.id = 0, array("I")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slot of every key, or the free slot where the search for it ended, and
        which keys are new."""
        slot = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        seen = self.key[slot]
        open_ = np.flatnonzero((seen != keys) & (seen != 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & ((1 << self.bits) - 1)
            seen[open_] = now = self.key[slot[open_]]
            open_ = open_[(now != keys[open_]) & (now != 0)]
        return slot, np.flatnonzero(seen == 0)

    def add(self, keys: np.ndarray, ids: list[list[int]]) -> None:
        """Remember the ids of pieces whose keys are new and distinct."""
        count = np.fromiter(map(len, ids), np.int32, len(ids))
        start = len(self.id) + np.cumsum(count) - count
        self.id.extend(chain.from_iterable(ids))
        self.held += len(keys)
        while len(keys):
            slot, _ = self.find(keys)
            self.key[slot] = keys       # one of those that end at the same free slot gets it
            done = self.key[slot] == keys
            self.start[slot[done]], self.count[slot[done]] = start[done], count[done]
            keys, start, count = keys[~done], start[~done], count[~done]

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a chunk of texts, and the offset of each text's first id."""
        starts, unsplit = piece_starts(data, offsets, self.special)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        keys = span_hashes(data, starts, ends) | np.uint64(1)
        slot, new = self.find(keys)
        if len(new):
            full = self.held + len(new) > 1 << (self.bits - 1) or len(self.id) > self.pool
            if full:
                new = np.arange(len(keys))
            fresh, first = np.unique(keys[new], return_index=True)
            if full:
                self.clear(len(fresh))
            first, raw = new[first], data.tobytes()
            self.add(fresh, [self.of_text(raw[start:end].decode("utf-8", "replace")) if whole
                             else self.of_piece(raw[start:end])
                             for start, end, whole in zip(starts[first].tolist(), ends[first].tolist(),
                                                          unsplit[first].tolist(), strict=True)])
            slot[new], _ = self.find(keys[new])
        count = self.count[slot].astype(np.int64)
        before = np.concatenate(([0], np.cumsum(count)))
        take = np.repeat(self.start[slot] - before[:-1], count)
        take += np.arange(before[-1])
        return np.frombuffer(self.id, np.uint32)[take], before[np.searchsorted(starts, offsets, "left")]


@functools.lru_cache(maxsize=2)
def tokenizer_ids(model: str, special: bool = True) -> PieceIds:
    """Ids by the tokenizers library; `model` is the text of its JSON file. The name of
    a special token in a text gives that token, as in the library, or is ordinary text
    if `special` is off."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    t = Tokenizer.from_str(model)
    t.encode_special_tokens = not special
    names = tuple(a.content.encode() for a in t.get_added_tokens_decoder().values()) if special else ()
    merge, token_id, symbols = t.model.tokenize, attrgetter("id"), dict(enumerate(byte_symbols()))

    def of_piece(piece: bytes) -> list[int]:
        text = piece.decode("latin-1")
        # Of printable ASCII, only the blank has another symbol.
        plain = piece.isascii() and text.isprintable()
        return list(map(token_id, merge(text.replace(" ", symbols[0x20]) if plain else text.translate(symbols))))

    def of_text(text: str) -> list[int]:
        return t.encode_batch_fast([text], add_special_tokens=False)[0].ids

    return PieceIds(of_piece, of_text, special=names)


def encoded(texts: pa.Array, pieces: PieceIds) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, ids, offsets of the ids of each text), chunk by chunk."""
    for row, end, data, offsets in chunks(texts):
        yield row, end, *pieces.ids(data, offsets)


def model_text(folder: str | None, name: str) -> str:
    """Text of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
