"""Conversations as ids and back, against plain strings. All turns are made up."""

import hashlib
import os
import random

import numpy as np
import pytest

from casebook.llm.chat import CONTROLS, ChatReader, chat_digests, format_chats
from casebook.llm.pieces import model_text


@pytest.fixture(scope="module")
def model():
    return model_text(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def turns():
    pick = random.Random(5)
    bits = [*CONTROLS, "\\", "<", "[", "s>", "INST]", "é", "的", "🙂", " ", "\n", "word", " ok", "<\\s>", "<|endoftext|>", "/"]
    rows = []
    for conv in [None, *range(60)]:
        for turn in range(pick.randint(1, 6)):
            role = pick.choice(["user", "assistant", "assistant", "system", "", None, "[ROLE]", "tool </s>"])
            text = pick.choice([None, "", "".join(pick.choices(bits, k=pick.randint(1, 30)))])
            rows.append((conv, turn, role, text, "clash"))
    return rows + [(99, t, ("user", "assistant")[t % 2], f"turn {t} " * 50, "clash") for t in range(700)]


def expected(turns):
    out = {}
    for conv, _, role, text, _ in turns:
        out.setdefault(conv, []).append((role or "", text or ""))
    return out


def test_conversations_come_back(spark, model, turns):
    docs = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, ids string").repartition(5)
    for part_ids in (1 << 20, 300):
        got = {r.conv_id: r for r in chat_digests(format_chats(docs, model, part_ids=part_ids), model).collect()}
        want = expected(turns)
        assert got.keys() == want.keys()
        for conv, said in want.items():
            learned = "".join(text for role, text in said if role == "assistant")
            row = got[conv]
            assert row.n_turns == len(said)
            assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
            assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_a_text_never_yields_a_control_string(spark, model, turns):
    reader = ChatReader(model)
    docs = spark.createDataFrame(turns[:150], "conv_id long, turn long, role string, text string, x string")
    for row in format_chats(docs, model).collect():
        ids = np.array(row.ids)
        texts = np.split(ids, np.flatnonzero(ids >= reader.first))
        assert not any(c in reader.text(t[t < reader.first]) for t in texts for c in CONTROLS)


def test_template_and_mask(spark, model):
    rows = [(1, 0, "system", "be kind"), (1, 1, "user", "hi"), (1, 2, "assistant", "hello"), (1, 2, "assistant", "hello")]
    row, = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), model).collect()
    reader, ids, loss = ChatReader(model), np.array(row.ids), np.array(row.loss)
    assert reader.text(ids) == "<s>[ROLE]system[/ROLE]be kind</s><s>[INST]hi[/INST]hello</s>hello</s>"
    assert reader.text(ids[loss]) == "hello</s>hello</s>" and row.turns == 4


def test_no_conversations(spark, model):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_digests(format_chats(none, model), model).count() == 0
