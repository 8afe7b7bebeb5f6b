"""Conversations as token ids with a loss mask, assembled from separately encoded parts.

Each turn is encoded on its own and set between reserved ids, which no text can
produce: they lie above the tokenizer's vocabulary. Whoever turns ids into text sees
them as control strings, so where a text itself holds such a string, a backslash is
put behind its first character (and one more where there are some already); reading
takes it out again.

    <s>[INST]question[/INST]answer</s><s>[ROLE]system[/ROLE]text</s>
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.pieces import byte_symbols, encoded, tokenizer_ids

#: Control strings; their ids follow the vocabulary in this order.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]")
_BEGIN, _END, _USER, _USER_END, _ROLE, _ROLE_END = range(len(CONTROLS))
#: First character of a control string, the backslashes behind it, and the rest.
_CONTROL_RE = r"([<\[])(\\*)(/?(?:s>|INST\]|ROLE\]))"
_ESCAPED = re.compile(_CONTROL_RE.replace(r"(\\*)", r"\\(\\*)"))

#: Ids after which a conversation goes on in another part.
PART_IDS = 1 << 20
_SEGMENT = "conv_id long, turn long, ids binary, learned int"
_PART = "conv_id long, part long, whole boolean, turns int, ids array<int>, loss array<boolean>"


@functools.lru_cache(maxsize=2)
def id_bytes(model: str) -> list[bytes]:
    """The bytes that each id of a byte-level tokenizers JSON file stands for."""
    file, byte = json.loads(model), {c: b for b, c in enumerate(byte_symbols())}
    special = {t["id"]: t["content"].encode() for t in file.get("added_tokens", [])}
    names = {i: bytes(map(byte.__getitem__, name)) for name, i in file["model"]["vocab"].items() if i not in special}
    names |= special
    return [names.get(i, b"") for i in range(max(names) + 1)]


def _encoder(model: str, first: int, number: np.dtype):
    """One segment for each turn: its text between the reserved ids of its role."""
    control = lambda *which: np.array(which, np.int64) + first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = tokenizer_ids(model, special=False)

        def frame(role: str) -> tuple[np.ndarray, np.ndarray]:
            if role == "user":
                return control(_BEGIN, _USER), control(_USER_END)
            if role == "assistant":
                return control(), control(_END)
            name = next(encoded(pa.array([role], pa.string()), pieces))[2]
            return np.concatenate((control(_BEGIN, _ROLE), name, control(_ROLE_END))), control(_END)

        for batch in batches:
            roles = batch.column(2).dictionary_encode()
            frames = [frame(r) for r in roles.dictionary.to_pylist()]
            answer = np.array([r == "assistant" for r in roles.dictionary.to_pylist()], bool)
            kind = roles.indices.to_numpy()
            heads, tails = (np.array([len(f[side]) for f in frames], np.int64)[kind] for side in (0, 1))
            for row, end, flat, offsets in encoded(batch.column(3), pieces):
                own, head, tail = kind[row:end], heads[row:end], tails[row:end]
                size = head + np.diff(offsets) + tail
                at = np.concatenate(([0], np.cumsum(size)))
                ids = np.zeros(at[-1], number)
                ids[np.arange(len(flat)) + np.repeat(at[:-1] + head - offsets[:-1], np.diff(offsets))] = flat
                for k in np.unique(own):
                    rows = np.flatnonzero(own == k)
                    ids[at[rows][:, None] + np.arange(len(frames[k][0]))] = frames[k][0]
                    ids[at[rows + 1][:, None] - len(frames[k][1]) + np.arange(len(frames[k][1]))] = frames[k][1]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row), batch.column(1).slice(row, end - row),
                    pa.Array.from_buffers(pa.binary(), end - row, [
                        None, pa.py_buffer((at * number.itemsize).astype(np.int32)), pa.py_buffer(ids)]),
                    pa.array(np.where(answer[own], size, 0).astype(np.int32))], ["conv_id", "turn", "ids", "learned"])
    return run


def _joiner(number: np.dtype, part_ids: int):
    """Segments in order, joined to conversations."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 33
        held: list[tuple[np.ndarray, np.ndarray]] = []
        out: list[tuple] = []
        name, turns, size, inner = None, 0, 0, False

        def close(whole: bool) -> None:
            nonlocal part, held, turns, size
            out.append((name, part, whole, turns, *(np.concatenate(x) for x in zip(*held, strict=True))))
            part, held, turns, size = part + 1, [], 0, 0

        def packed() -> pa.RecordBatch:
            names, parts, wholes, counts, ids, loss = zip(*out, strict=True)
            at = pa.array(np.concatenate(([0], np.cumsum([len(x) for x in ids]))), pa.int32())
            batch = pa.RecordBatch.from_arrays([
                pa.array(names, pa.int64()), pa.array(parts, pa.int64()), pa.array(wholes), pa.array(counts, pa.int32()),
                pa.ListArray.from_arrays(at, pa.array(np.concatenate(ids).astype(np.int32))),
                pa.ListArray.from_arrays(at, pa.array(np.concatenate(loss)))],
                ["conv_id", "part", "whole", "turns", "ids", "loss"])
            out.clear()
            return batch

        for batch in batches:
            names, segments = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            ids = np.frombuffer(b"".join(segments), number)
            ends = np.cumsum([len(s) for s in segments]) // number.itemsize
            step = np.zeros(len(ids) + 1, np.int32)     # +1 where learning begins, -1 where it ends
            np.add.at(step, ends - batch.column(3).to_numpy(), 1)
            np.add.at(step, ends, -1)
            loss = np.cumsum(step[:-1]) > 0
            start = 0
            for i, end in enumerate(ends.tolist()):
                if held and names[i] != name or size >= part_ids:
                    # The first and the last conversation of a task may go on in another one.
                    close(whole=inner and names[i] != name)
                    inner = names[i] != name
                name = names[i]
                held.append((ids[start:end], loss[start:end]))
                turns, size, start = turns + 1, size + end - start, end
                if len(out) >= 1000:
                    yield packed()
            # What is held must not keep the whole batch in memory.
            held = [tuple(np.concatenate(x) for x in zip(*held, strict=True))] if held else []
            if out:
                yield packed()
        if held:
            close(whole=False)
            yield packed()
    return run


def format_chats(turns: DataFrame, model: str, *, part_ids: int = PART_IDS) -> DataFrame:
    """Conversations from rows of conv_id, turn, role and text, for training on what
    the role `assistant` says. `model` is the text of a byte-level tokenizers JSON file.

    Rows: conv_id, part, turns, ids and loss, which tells for every id whether it is
    learned: an answer and the id that ends it. A conversation that is longer than
    `part_ids`, or that two tasks share, has several parts, in rising order; `whole`
    marks parts that hold all of theirs for certain. Rows of one conversation stand by
    turn (nulls first), then by their ids. A null text or role is empty, any role may
    occur, rows with a null conv_id form one conversation, repeated rows are repeated
    turns, and an empty table gives no rows."""
    first = len(id_bytes(model))
    number = np.dtype(np.min_scalar_type(first + len(CONTROLS)))
    escaped = F.regexp_replace(F.coalesce("text", F.lit("")), F.lit(_CONTROL_RE), F.lit(r"$1\\$2$3"))
    role = F.regexp_replace(F.coalesce("role", F.lit("")), F.lit(_CONTROL_RE), F.lit(r"$1\\$2$3"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), escaped.alias("text"))
    # Texts are encoded where they lie; a long conversation is spread by its turns.
    place = ["conv_id", "turn"]
    return (rows.mapInArrow(_encoder(model, first, number), _SEGMENT).repartitionByRange(*place)
            .sortWithinPartitions(*place, "ids").mapInArrow(_joiner(number, part_ids), _PART))


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


class ChatReader:
    """Reads ids of `format_chats` back."""

    def __init__(self, model: str):
        words = id_bytes(model)
        self.first = len(words)
        self.words = [*words, *(c.encode() for c in CONTROLS)]

    def text(self, ids: np.ndarray) -> str:
        return b"".join(map(self.words.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def turns(self, ids: np.ndarray, loss: np.ndarray) -> Iterator[tuple[str, str, str]]:
        """Role, text and the text under the mask of every turn."""
        marks = np.flatnonzero(ids >= self.first)
        kinds = (ids[marks] - self.first).tolist()
        start, k = 0, 0                 # first id of the turn, next mark
        while k < len(marks):
            role, body = "assistant", start
            if kinds[k] == _BEGIN:
                role, body, k = "user", marks[k + 1] + 1, k + 2
                if kinds[k - 1] == _ROLE:
                    role, body, k = unescaped(self.text(ids[body:marks[k]])), marks[k] + 1, k + 1
            end = marks[k]
            learned = ids[start:end][loss[start:end]]
            yield role, unescaped(self.text(ids[body:end])), unescaped(self.text(learned[learned < self.first]))
            start, k = end + 1, k + 1


def _digester(model: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, name, state, out = ChatReader(model), None, None, []

        def close() -> None:
            turns, said, learned = state[:3]
            out.append((name, turns, said.hexdigest(), state[3], learned.hexdigest(), state[4]))

        def packed() -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)],
                                               ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
            out.clear()
            return batch

        for batch in batches:
            flat, lost = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in (1, 2))
            ends = np.cumsum(batch.column(1).value_lengths().to_numpy())
            start = 0
            for conversation, end in zip(batch.column(0).to_pylist(), ends.tolist(), strict=True):
                if state is None or conversation != name:
                    if state:
                        close()
                    name, state = conversation, [0, hashlib.sha256(), hashlib.sha256(), 0, 0]
                ids, loss = flat[start:end], lost[start:end]
                for role, text, learned in reader.turns(ids, loss):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                    state[2].update(learned.encode())
                    state[3] += len(learned)
                state[4] += len(reader.text(ids))
                start = end
            if out:
                yield packed()
        if state:
            close()
            yield packed()
    return run


def chat_digests(parts: DataFrame, model: str) -> DataFrame:
    """What the ids of each conversation say, to compare it with its source: number of
    turns, SHA-256 of role and text of all turns (each followed by a line break),
    length and SHA-256 of the text under the loss mask, and length of the formatted
    text. Memory doesn't grow with a conversation; one that lies in several parts is
    read by one task, as such a digest must be."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    rows = parts.select("conv_id", "ids", "loss", "part", "whole")
    shared = rows.filter("NOT whole").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return (rows.filter("whole").select("conv_id", "ids", "loss").mapInArrow(_digester(model), schema)
            .unionByName(shared.select("conv_id", "ids", "loss").mapInArrow(_digester(model), schema)))
