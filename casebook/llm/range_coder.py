"""Adaptive context-mixing range coder for blocks of token ids.

A block is coded on its own: the model starts empty, learns from the ids as they
pass and is thrown away, so blocks can be read in any order and a damaged one
costs only itself. Three predictions are mixed for every id:

* order 2: the id that last followed the two ids before,
* order 1: the id that last followed the id before,
* order 0: how often each id has occurred in the block.

Each context trusts its prediction by its recent success, and the weight of each
pair of trust levels follows how often such predictions have come true. The mixed
probability of the id drives an arithmetic coder.

The ids of a block lie in rows of equal length ("lanes"), and one step codes one
id of every lane with the shared model. Array operations over all lanes keep the
cost of an id between 100 and 200 nanoseconds without compiled code.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_U = np.uint64
_TOTAL_BITS = 26            # of a mixed probability
_COUNT_BITS = 20            # of an order-0 probability
_TOTAL = 1 << _TOTAL_BITS
_PAIR_BITS = 18             # slots for order-2 contexts
_TRUST_BITS = 3
_TRUST = 1 << _TRUST_BITS   # trust levels of a context
_MIX1, _MIX2 = np.int32(-1640531535), np.int32(-2048144777)  # odd factors that scatter pairs of ids
_LOW = _U((1 << 32) - 1)
_HEAD = struct.Struct("<IIII")


class CorruptBlock(ValueError):
    """A block whose checksum does not fit its ids."""


class _Model:
    """The adaptive predictions of a block. Masses and ids are 32-bit integers and their
    products floats, which are exact below 2^53 and cheaper than 64-bit integers."""

    def __init__(self, vocab: int, lanes: int, invert: bool):
        if vocab > 1 << (_COUNT_BITS - 1):
            raise ValueError(f"ids must be below {1 << (_COUNT_BITS - 1)}")
        self.vocab, self.invert = vocab, invert
        self.every_id = np.arange(vocab, dtype=np.uint16 if vocab <= 1 << 16 else np.int32)
        self.counts = np.zeros(vocab, np.int64)
        # A context's slot holds the id it predicts, times _TRUST, plus its trust level.
        self.after1, self.after2 = np.zeros(vocab, np.int32), np.zeros(1 << _PAIR_BITS, np.int32)
        self.last1, self.last2 = np.zeros(lanes, np.int32), np.zeros(lanes, np.int32)
        self.context1 = np.zeros(lanes, np.int64)
        # By pair of trust levels: predictions made, and those of each order that came true.
        self.outcomes = np.zeros(_TRUST * _TRUST * 4)
        self.latest: list[np.ndarray] = []
        self.refresh(np.zeros(0, np.int32))

    def refresh(self, seen: np.ndarray) -> None:
        """Bring the order-0 table and the mixing weights up to date."""
        self.counts += np.bincount(seen, minlength=self.vocab)
        total = int(self.counts.sum())
        counts = self.counts if total else np.ones(self.vocab, np.int64)
        upto = np.concatenate(([0], np.cumsum(counts)))
        # Every id keeps a share, so that one not seen yet can be coded.
        upto = (upto * ((1 << _COUNT_BITS) - self.vocab) / upto[-1]).astype(np.int32)
        upto += np.arange(self.vocab + 1, dtype=np.int32)
        self.start, self.end = upto[:-1], upto[1:]
        if self.invert:
            self.id_at = np.repeat(self.every_id, self.end - self.start)
        if self.latest:
            self.outcomes += np.bincount(np.concatenate(self.latest), minlength=len(self.outcomes))
            self.latest = []
        came = self.outcomes.reshape(-1, 4)
        made = came.sum(1) + 2
        self.weight1 = ((came[:, 2] + came[:, 3] / 2 + 0.05) / made * 0.98 * _TOTAL).astype(np.int32)
        self.weight2 = ((came[:, 1] + came[:, 3] / 2 + 0.05) / made * 0.98 * _TOTAL).astype(np.int32)
        self.weight0 = (_TOTAL - self.weight1 - self.weight2) / (1 << _COUNT_BITS)

    def predict(self) -> None:
        pair = (self.last2 * _MIX2 + self.last1 * _MIX1).view(np.uint32) >> np.uint32(32 - _PAIR_BITS)
        self.context2 = pair.astype(np.int64)
        slot1, slot2 = self.after1.take(self.context1), self.after2.take(self.context2)
        self.id1, self.id2 = slot1 >> _TRUST_BITS, slot2 >> _TRUST_BITS
        self.level1, self.level2 = slot1.astype(np.uint8) & (_TRUST - 1), slot2.astype(np.uint8) & (_TRUST - 1)
        self.level = (self.level2 << _TRUST_BITS) | self.level1
        level = self.level.astype(np.int64)
        self.mass1, self.mass2 = self.weight1.take(level), self.weight2.take(level)
        # Mass of order 0 for each unit of an order-0 probability.
        self.unit0 = self.weight0.take(level)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the ids' share of the mixed probability."""
        self.coded = ids.astype(np.int64)
        low = (self.start.take(self.coded) * self.unit0).astype(np.int32)
        width = (self.end.take(self.coded) * self.unit0).astype(np.int32)
        width -= low
        self.right1, self.right2 = self.id1 == ids, self.id2 == ids
        width += self.mass1 * self.right1
        width += self.mass2 * self.right2
        low += self.mass1 * (self.id1 < ids)
        low += self.mass2 * (self.id2 < ids)
        return low, width

    def find(self, at: np.ndarray) -> np.ndarray:
        """The ids whose share holds the points `at`."""
        first, second = np.minimum(self.id1, self.id2), np.maximum(self.id1, self.id2)
        mass = np.where(self.id1 > self.id2, self.mass2, self.mass1)
        end1 = (self.end.take(first) * self.unit0).astype(np.int32)
        end2 = (self.end.take(second) * self.unit0).astype(np.int32)
        # Take out the predicted ids' own masses as far as they lie before the
        # point; a point inside such a mass becomes the last one of that id.
        rest = np.minimum(at, np.maximum(at - mass, end1 - 1))
        rest = np.minimum(rest, np.maximum(at - self.mass1 - self.mass2, end2 - 1))
        # Exact: the quotient is below 2^21, so rounding cannot lift it to the next whole number.
        place = (rest + (1 - 1 / (1 << _COUNT_BITS))) / self.unit0
        return self.id_at.take(place.astype(np.int64), mode="clip")

    def learn(self, ids: np.ndarray) -> None:
        """Update the contexts of the ids that `interval` was last asked for, and the
        record that the weights come from."""
        right1, right2 = self.right1.view(np.uint8), self.right2.view(np.uint8)
        self.latest.append((self.level << 2) | (right1 << 1) | right2)
        # A right prediction stays and is trusted more, a wrong one gives way to the id.
        slot = ids << _TRUST_BITS
        self.after1[self.context1] = slot + np.minimum(self.level1 + 1, _TRUST - 1) * right1
        self.after2[self.context2] = slot + np.minimum(self.level2 + 1, _TRUST - 1) * right2
        self.last2, self.last1, self.context1 = self.last1, ids, self.coded


def _refreshes(step: int) -> bool:
    return step in (1, 2, 4, 8, 16) or (step % 32 == 0 and step > 0)


def _shape(n: int) -> tuple[int, int]:
    steps = max(1, min(n, 512 if n >= 1 << 20 else 256))
    return -(-n // steps), steps


def encode_block(ids: np.ndarray, vocab: int) -> bytes:
    """One block of ids, each below `vocab`, with its length and checksum."""
    ids = np.ascontiguousarray(ids, "<u4")
    head = (len(ids), vocab, zlib.crc32(ids))
    if not len(ids):
        return _HEAD.pack(*head, 0)
    lanes, steps = _shape(len(ids))
    grid = np.zeros(lanes * steps, np.int32)
    grid[:len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = _Model(vocab, lanes, invert=False)
    low, span = np.zeros(lanes, _U), np.full(lanes, (1 << 64) - 1, _U)
    lane_of, words, done = [], [], 0
    for step in range(steps):
        if _refreshes(step):
            model.refresh(grid[done:step].ravel())
            done = step
        model.predict()
        start, width = model.interval(grid[step])
        unit = span >> _U(_TOTAL_BITS)
        low += unit * start.astype(_U)
        span = unit * width.astype(_U)
        out = np.flatnonzero(span <= _LOW)
        if len(out):
            base = low[out]
            lane_of.append(out)
            words.append((base >> _U(32)).astype("<u4"))
            # A span that crosses a word border ends there, so no carry is left.
            span[out] = np.minimum(span[out], _LOW - (base & _LOW) + _U(1)) << _U(32)
            low[out] = base << _U(32)
        model.learn(grid[step])
    every = np.arange(lanes)
    lane_of += [every, every]
    words += [(low >> _U(32)).astype("<u4"), (low & _LOW).astype("<u4")]
    # Short numbers are sorted by counting.
    lane_of = np.concatenate(lane_of).astype(np.uint16 if lanes <= 1 << 16 else np.int64)
    words = np.concatenate(words)
    order = np.argsort(lane_of, kind="stable")
    length = np.bincount(lane_of, minlength=lanes).astype("<u4")
    return _HEAD.pack(*head, lanes) + length.tobytes() + words[order].tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises CorruptBlock if they do not fit its checksum."""
    try:
        n, vocab, crc, lanes = _HEAD.unpack_from(block)
        ids = _decoded(block, n, vocab, lanes) if n else np.zeros(0, "<u4")
    except (struct.error, IndexError, ValueError, ZeroDivisionError, MemoryError) as e:
        raise CorruptBlock("the block cannot be read") from e
    if zlib.crc32(ids) != crc:
        raise CorruptBlock("the ids of the block do not fit its checksum")
    return ids


def _quotient(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a // b for quotients below 2^32, by floating point: a little more than the true
    quotient, so that only a step too far is left to correct."""
    q = (a / b + 2 ** -8).astype(_U)
    q -= q * b > a
    return q


def _decoded(block: bytes, n: int, vocab: int, lanes: int) -> np.ndarray:
    if (shape := _shape(n))[0] != lanes:
        raise ValueError("lanes")
    steps = shape[1]
    length = np.frombuffer(block, "<u4", lanes, _HEAD.size).astype(np.int64)
    words = np.frombuffer(block, "<u4", -1, _HEAD.size + 4 * lanes).astype(_U)
    at = np.cumsum(length) - length
    code = (words[at] << _U(32)) | words[at + 1]
    at += 2
    grid = np.zeros((steps, lanes), np.int32)
    model = _Model(vocab, lanes, invert=True)
    low, span = np.zeros(lanes, _U), np.full(lanes, (1 << 64) - 1, _U)
    done = 0
    for step in range(steps):
        if _refreshes(step):
            model.refresh(grid[done:step].ravel())
            done = step
        model.predict()
        unit = span >> _U(_TOTAL_BITS)
        point = np.minimum(_quotient(code - low, unit), _U(_TOTAL - 1)).astype(np.int32)
        grid[step] = model.find(point)
        ids = grid[step]
        start, width = model.interval(ids)
        low += unit * start.astype(_U)
        span = unit * width.astype(_U)
        out = np.flatnonzero(span <= _LOW)
        if len(out):
            base = low[out]
            span[out] = np.minimum(span[out], _LOW - (base & _LOW) + _U(1)) << _U(32)
            low[out] = base << _U(32)
            code[out] = (code[out] << _U(32)) | words[at[out]]
            at[out] += 1
        model.learn(ids)
    return np.ascontiguousarray(grid.T).ravel()[:n].astype("<u4")
