"""Token operators against the tokenizer libraries, on texts made for the test."""

import base64
import os
import random
import signal
import zlib

import numpy as np
import pyarrow as pa
import pytest

from casebook.llm.packing import Room, best_fit, pack_documents
from casebook.llm.piece_bpe import encode_and_decode
from casebook.llm.pieces import SPLIT_PATTERN, PieceIds, encoded, model_text, tokenizer_ids
from casebook.llm.range_coder import CorruptBlock, decode_block, encode_block
from casebook.llm.token_files import read_token_files, write_token_files

PARTS = ["'s", "'re", "'", " ", "  ", "\n", "\t", "a", "B", "é", "É", "×", "1", "23", "!", "<|endoftext|>", "…",
         "漢", "\x1c", "\x85", "'ll", "'tis", "ß", "ª", "🙂", "\r\n", "_", "word", " the", " License"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    latin = [p for p in PARTS if all(ord(c) < 128 or 0xC0 <= ord(c) <= 0xFF and c != "×" for c in p)]
    made = ["".join(pick.choices(pool, k=pick.randint(0, 40))) for pool in (PARTS, latin) for _ in range(400)]
    return [None, "", " ", "a<|endoftext|> b", "<|endoftext|>", "<|endo", "ftext|>", *made, "long word " * 30_000, "x" * 50_000, made[5], made[5]]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return t


def frame(spark, texts):
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length int").repartition(5)


def test_ids_equal_the_library(texts, tokenizer):
    want = [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for row, end, ids, offsets in encoded(pa.array(texts), tokenizer_ids(model_text(None, "byte_bpe_50k.json"))):
        for k in range(end - row):
            assert ids[offsets[k]:offsets[k + 1]].tolist() == want[row + k], texts[row + k]


def test_a_text_can_have_more_pieces_than_the_table_has_slots():
    pieces = PieceIds(list, lambda text: list(text.encode()), bits=4)
    texts = ["a b", " ".join(map(str, range(500))), "a b c", " ".join(map(str, range(90)))]
    for text in texts:
        # A table without a free slot would be searched for ever.
        signal.alarm(60)
        (_, _, ids, _), = encoded(pa.array([text]), pieces)
        signal.alarm(0)
        assert bytes(ids.tolist()) == text.encode()


def test_round_trip_equals_tiktoken(spark, texts):
    import tiktoken
    ranks = model_text(None, "byte_bpe_50k.tiktoken")
    table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines())}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    got = {r.doc_id: r for r in encode_and_decode(frame(spark, texts), ranks).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()


@pytest.mark.parametrize("block_ids", [1, 5000, 1 << 21])
def test_token_files_hold_every_document_in_order(spark, texts, tokenizer, tmp_path, block_ids):
    path = str(tmp_path / "ids")
    write_token_files(frame(spark, texts), path, model_text(None, "byte_bpe_50k.json"),
                      vocab=50_257, end_id=2, block_ids=block_ids)
    at = 0
    for i, row in enumerate(sorted(read_token_files(spark, path).collect(), key=lambda r: r.doc_id)):
        want = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (i, at, want)
        at += len(want)


def test_blocks_round_trip_and_report_damage():
    rng, reported = np.random.default_rng(3), 0
    for n in (0, 1, 2, 255, 257, 3000):
        for vocab in (1, 2, 300, 50_257):
            for ids in (rng.integers(0, vocab, n), np.full(n, vocab - 1), np.minimum(rng.geometric(0.05, n) - 1, vocab - 1)):
                block = encode_block(ids.astype(np.uint32), vocab)
                assert (decode_block(block) == ids).all()
                if n == 3000 and vocab > 2:
                    # Damage made for the test: one bit is turned. It may lie in
                    # bits that no id needs; wrong ids must never come back.
                    hurt = bytearray(block)
                    hurt[len(hurt) // 2] ^= 16
                    try:
                        assert (decode_block(bytes(hurt)) == ids).all()
                    except CorruptBlock:
                        reported += 1
    assert reported > 2
    with pytest.raises(CorruptBlock):
        decode_block(b"short")
    skewed = np.tile(rng.integers(0, 50_000, 500), 400).astype(np.uint32)
    assert len(encode_block(skewed, 50_257)) < len(skewed) / 4


@pytest.mark.parametrize(("n", "vocab", "size", "checksum"), [
    (1, 3, 28, 933002623), (70_000, 50_257, 134_124, 2168034759), (300_001, 300_000, 622_012, 3448518980)])
def test_coded_blocks_keep_their_bytes(n, vocab, size, checksum):
    """Stores that were written before must stay readable."""
    at = np.arange(n, dtype=np.int64)
    ids = (at * at % 977 * (at % 13 + 1) * (at // 5000 + 1)) % vocab
    block = encode_block(ids, vocab)
    assert (len(block), zlib.crc32(block)) == (size, checksum)
    assert (decode_block(block) == ids).all()


def packed_ok(rows, tokens):
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= tokens
    return len(by)


def test_packing_places_every_token_once(spark, texts, tokenizer):
    rows = pack_documents(frame(spark, texts), model_text(None, "byte_bpe_50k.json"), end_id=2,
                          room=Room(64), pieces_a_task=2000).collect()
    sequences = packed_ok(rows, 64)
    total = 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert all(r.length == 64 for r in own[1:])
        at = 0
        for r in own:
            assert (r.start, r.ids_crc32) == (at, zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes()))
            at += r.length
        assert at == len(ids)
        total += at
    assert sequences <= 1.02 * total / 64 + 3


def test_best_fit_keeps_every_limit():
    rng = np.random.default_rng(1)
    for room in (Room(), Room(documents=5), Room(attention=400_000), Room(documents=3, attention=500_000)):
        lengths = rng.integers(0, 600, 5000)
        sequence, offset = best_fit(lengths, room)
        n = sequence.max() + 1
        assert np.bincount(sequence, lengths, n).max() <= 1024
        assert np.bincount(sequence).max() <= (room.documents or 1024)
        assert np.bincount(sequence, lengths.astype(float) ** 2, n).max() <= (room.attention or 1024 ** 2)
    with pytest.raises(ValueError):
        best_fit(np.array([2000]), Room())


def test_empty_tables(spark, tmp_path):
    docs = frame(spark, ["x"]).limit(0)
    model, ranks = model_text(None, "byte_bpe_50k.json"), model_text(None, "byte_bpe_50k.tiktoken")
    write_token_files(docs, str(tmp_path / "none"), model, vocab=50_257)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
    assert encode_and_decode(docs, ranks).count() == pack_documents(docs, model).count() == 0
    null_id = spark.createDataFrame([(None, "a b"), (None, None)], "doc_id long, text string")
    assert encode_and_decode(null_id, ranks).count() == 2
    assert {r.ids_crc32 for r in pack_documents(null_id, model, end_id=2).collect()} >= {
        zlib.crc32(np.array([2], "<u4").tobytes())}
