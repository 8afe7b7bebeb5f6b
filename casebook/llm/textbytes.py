"""Vectorised reading of text columns inside Arrow tasks.

A batch of texts is one array of UTF-8 bytes and an array of offsets. Words and
tokenizer pieces are found and hashed for a whole chunk of texts at once, so the
cost per byte is a few array operations and no text becomes a Python string.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; the arrays of a chunk take about 40 times that.
CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 4096

_ASCII = np.arange(256)
_DIGIT = (_ASCII >= 0x30) & (_ASCII <= 0x39)
_UPPER = (_ASCII >= 0x41) & (_ASCII <= 0x5A)
_LOWER = (_ASCII >= 0x61) & (_ASCII <= 0x7A)
#: Word bytes: ASCII letters and digits, and every byte of a non-ASCII character.
WORD = _DIGIT | _UPPER | _LOWER | (_ASCII >= 0x80)
#: Letter bytes; characters beyond ASCII count as letters.
LETTER = _UPPER | _LOWER | (_ASCII >= 0x80)

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_rng = np.random.default_rng(20240117)
#: A random 64-bit value for every byte, and the same with A-Z folded to a-z.
EXACT = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
FOLDED = EXACT.copy()
FOLDED[0x41:0x5B] = EXACT[0x61:0x7B]


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWER: list[np.ndarray] = []


def _tables() -> tuple[np.ndarray, np.ndarray]:
    if not _POWER:
        _POWER.extend((_powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))))
    return _POWER[0], _POWER[1]


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS,
           ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of whole texts of at most `max_bytes`
    (one longer text is a run of its own): (first row, end row, bytes, offsets).
    A null reads as an empty text."""
    if not len(texts):
        return
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(at, at[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), row + max_rows, len(texts))
        yield row, end, raw[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end
    # A worker outlives its task; what earlier batches took should not stay with it.
    pa.default_memory_pool().release_unused()


#: Code points of scripts that put no blanks between words: Thai and Lao, Myanmar,
#: Khmer, kana, Bopomofo and Chinese characters.
_UNSPACED = ((0xE00, 0xF00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x3005, 0x3008), (0x3021, 0x302A), (0x3031, 0x3130),
             (0x31A0, 0x31C0), (0x31F0, 0x3200), (0x3400, 0x4DC0), (0x4E00, 0xA000), (0xF900, 0xFB00), (0xFF66, 0xFFA0),
             (0x1AFF0, 0x1B170), (0x20000, 0x40000))
_JOINED, _BETWEEN, _ALONE = 0, 1, 2


@functools.cache
def _roles() -> np.ndarray:
    """For each code point: part of a word, between words, or a word of its own."""
    role = np.full(0x110000, _JOINED, np.uint8)
    for first, end in _UNSPACED:
        role[first:end] = _ALONE
    kinds = ((c, unicodedata.category(chr(c))) for c in range(0x80, 0x20000))
    between = [c for c, kind in kinds if kind[0] in "PZ" or kind == "Cc"]
    role[[*between, 0x200B, 0xFEFF]] = _BETWEEN     # the last two are blanks without width
    return role


def _split_characters(data: np.ndarray, inside: np.ndarray, cut: np.ndarray) -> None:
    """Take separators beyond ASCII out of `inside`, and `cut` around characters that
    are words of their own."""
    lead = np.flatnonzero(data >= 0xC2)
    size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
    code = data[lead].astype(np.int64) & (0x7F >> size)
    for j in range(1, 4):
        more = size > j
        code[more] = code[more] << 6 | data[lead[more] + j] & 0x3F
    role = _roles()[code]
    for j in range(4):
        inside[lead[(role == _BETWEEN) & (size > j)] + j] = False
    alone = role == _ALONE
    cut[lead[alone]] = True
    cut[lead[alone] + size[alone]] = True


def word_spans(data: np.ndarray, offsets: np.ndarray, characters: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of every word: a longest run of word bytes in a text.

    With `characters`, punctuation and white space beyond ASCII separate words too,
    and each character of a script without blanks between words is a word."""
    inside = WORD[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    if characters and ((data == 0xC2) | (data > 0xC3)).any():      # after C3 come Latin letters
        _split_characters(data, inside, cut)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | cut[1:-1]
    last[:-1] &= ~inside[1:] | cut[1:-1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                table: np.ndarray = EXACT) -> np.ndarray:
    """64-bit hash of every span of bytes, the same wherever the span stands.

    A running sum of byte value times power of its place gives every span by one
    subtraction. Places count within blocks, so the power tables have a fixed
    size; the few spans that cross a block border are summed on their own."""
    power, inverse = _tables()
    sums = np.zeros(len(data) + 1, np.uint64)
    for b in range(0, len(data), _BLOCK):
        part = table.take(data[b:b + _BLOCK])
        part *= power[:len(part)]
        np.cumsum(part, out=sums[b + 1:b + 1 + len(part)])
        sums[b + 1:b + 1 + len(part)] += sums[b]
    h = (sums[ends] - sums[starts]) * inverse[starts % _BLOCK]
    for i in np.flatnonzero(starts // _BLOCK != (ends - 1) // _BLOCK):
        total, scale = 0, 1
        for b in range(starts[i], ends[i], _BLOCK):
            part = table[data[b:min(b + _BLOCK, ends[i])]]
            total = (total + scale * int((part * power[:len(part)]).sum(dtype=np.uint64))) % (1 << 64)
            scale = scale * pow(_BASE, _BLOCK, 1 << 64) % (1 << 64)
        h[i] = total
    return mix(h)
