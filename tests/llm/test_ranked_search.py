"""Ranked search against scoring every document for every item. Texts are made up."""

import collections
import math
import random
import re

from casebook.llm.ranked_search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, k):
    own = [(i, collections.Counter(terms(t))) for i, t in docs]
    total, n_docs = sum(c.total() for _, c in own), sum(bool(c) for _, c in own)
    df = collections.Counter(t for _, c in own for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in own:
            m = 100 - 25 + 25 * c.total() * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_search_equals_scoring_all(spark):
    pick = random.Random(8)
    words = ["the", "The", "of", "é", "7", "K"] + [f"w{i}" for i in range(300)]
    weight = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: pick.choice([" ", "-", "\n"]).join(pick.choices(words, weight, k=n))
    docs = [(i, text(pick.randint(1, 60))) for i in range(1500)]
    docs += [(2000 + i, docs[7][1]) for i in range(40)] + [(3000, None), (3001, ""), (3002, "..."), (3003, "the " * 30_000)]
    items = [(i, text(pick.randint(1, 25))) for i in range(40)] + [(50, None), (51, "unheard"), (52, docs[7][1]), (53, "the the of")]
    d = spark.createDataFrame([(*r, 0) for r in docs], "doc_id long, text string, term long").repartition(3)
    i = spark.createDataFrame([(*r, 0) for r in items], "item_id long, text string, n long")
    for k, block, scan in ((20, 1 << 15, 1 << 20), (3, 100, 100)):
        got = sorted(map(tuple, ranked_search(d, i, k, terms_a_scan=scan, block_docs=block).collect()))
        assert got == brute(docs, items, k)


def test_odd_tables(spark):
    d = spark.createDataFrame([(1, "a b"), (1, "a"), (None, "a"), (4, None), (5, "x y")], "doc_id long, text string")
    i = spark.createDataFrame([(None, "a"), (2, "a"), (2, "a"), (2, "b")], "item_id long, text string")
    got = ranked_search(d, i).collect()
    assert sorted((r.rank, r.doc_id) for r in got if r.item_id is None)[0][1] == 1
    assert [r.rank for r in sorted(got, key=lambda r: r.rank) if r.item_id == 2] == [1, 2, 3]
    assert ranked_search(d.limit(0), i).count() == 0 and ranked_search(d, i.limit(0)).count() == 0
