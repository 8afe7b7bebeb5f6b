"""Vector search and shards against brute force on made-up rows."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from casebook.llm.shards import assign_shards
from casebook.llm.vector_search import exact_top_k


def brute(rows, k):
    out = []
    for q, v in rows:
        if q % 5 == 0:
            scored = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), i) for i, w in rows if i != q)
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize(("size", "dims", "top", "scan"), [(700, 16, 300, 4096), (60, 3, 2, 7), (300, 4, 10 ** 9, 4096), (3, 2, 5, 4096)])
def test_top_k_equals_brute_force(spark, size, dims, top, scan):
    rng = np.random.default_rng(size)
    near = rng.integers(-top, top, (9, dims))
    rows = [(i, (near[i % 9] + rng.integers(-2, 3, dims)).tolist()) for i in range(size)]
    rows += [(size + i, near[0].tolist()) for i in range(40)]        # one vector that is very common
    rows += [(size + 50, []), (size + 51, [7])]
    odd = [(None, near[0].tolist()), (size + 60, None), (size + 61, [None] * dims), rows[0]]
    frame = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, vector array<long>, exact string")
    got = exact_top_k(frame.repartition(4), F.col("vec_id") % 5 == 0, 5, queries_a_scan=scan).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == brute(rows, 5)


def test_top_k_of_large_vectors_that_lie_apart(spark):
    rows = [(i, v) for i, v in enumerate(np.random.default_rng(2).normal(0, 3e6, (2048, 64)).astype(int).tolist())]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(1)
    got = {(r.query_id, r["rank"]): r.vec_id for r in exact_top_k(frame, F.col("vec_id") % 5 == 0).collect()}
    v = np.array([v for _, v in rows])
    score = v[::5] @ v.T
    score[np.arange(len(score)), np.arange(0, len(v), 5)] = np.iinfo(np.int64).min
    best = np.argsort(-score.astype(float), axis=1)[:, :5]
    assert got == {(5 * q, r + 1): i for q, row in enumerate(best.tolist()) for r, i in enumerate(row)}


def test_top_k_of_no_vectors(spark):
    frame = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert exact_top_k(frame, F.col("vec_id") % 5 == 0).count() == 0


def shard_rows(spark, texts):
    pick = random.Random(1)
    rows = [(i, t, pick.choice(["en", "de", None]), "src0" if i % 3 else f"src{i % 17}", None if i % 50 == 0 else len(t or ""), "clash")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, digest string")


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    pick = random.Random(3)
    texts = [None, "", "é"] + ["w" * pick.randint(1, 400) + str(i) for i in range(4000)]
    texts += [t for t in texts[100:160] for _ in range(pick.randint(1, 6))]
    got = {r.doc_id: r for r in assign_shards(shard_rows(spark, texts), 24).collect()}
    assert len(got) == len(texts)
    size, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        assert (got[i].size, got[i].text_crc32) == (len(raw) + 8, zlib.crc32(raw))
        size[got[i].shard] += got[i].size
        slots[got[i].shard].append(got[i].slot)
        homes[raw].add(got[i].shard)
    assert sorted(size) == list(range(24))
    assert max(size.values()) < 1.02 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_a_group_of_copies_larger_than_a_shard_is_cut(spark):
    rows = assign_shards(shard_rows(spark, ["hot text " * 9] * 3000 + [f"other text {i} " * 9 for i in range(3000)]), 10)
    sizes = [r["sum(size)"] for r in rows.groupBy("shard").sum("size").collect()]
    assert len(sizes) == 10 and max(sizes) < 1.1 * min(sizes)


def test_shards_of_odd_tables(spark):
    assert assign_shards(shard_rows(spark, []), 24).count() == 0
    few = spark.createDataFrame([(None, "a"), (4, "a"), (4, "a"), (5, None)], "doc_id long, text string")
    assert assign_shards(few, 24).count() == 4
    assert assign_shards(few, target_bytes=1 << 20).select("shard").distinct().count() == 1
