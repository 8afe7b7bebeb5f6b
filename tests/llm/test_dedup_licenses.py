"""Exact duplicates and license notices against brute force on made-up texts."""

import hashlib
import random
import re

from casebook.llm.exact_dedup import exact_duplicates
from casebook.llm.licenses import PHRASES, license_scan


def frame(spark, texts, parts=7):
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, run string, digest int").repartition(parts)


def test_exact_duplicates_equal_brute_force(spark):
    pick = random.Random(2)
    texts = [None, "", " \n", "a b", "ab", "a b", "a\x1cb"] + [
        "".join(pick.choices(["a", "é", " ", "\t", "\v", "b"], k=pick.randint(0, 5))) for _ in range(600)]
    texts += ["hot text"] * 400 + ["long " * 40_000]
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    groups = {}
    for i, b in enumerate(bare):
        groups.setdefault(b, []).append(i)
    for fan_in in (2, 16):
        got = {r.doc_id: r for r in exact_duplicates(frame(spark, texts), fan_in=fan_in).collect()}
        assert len(got) == len(texts)
        for b, ids in groups.items():
            keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
            for i in ids:
                assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(ids), i == keep)
                assert got[i].text_sha256 == hashlib.sha256(b.encode()).hexdigest()


def test_duplicates_of_odd_tables(spark):
    assert exact_duplicates(frame(spark, ["x"]).limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "t"), (3, "t"), (3, "t"), (9, "t")], "doc_id long, text string")
    got = sorted(((r.doc_id or -1, r.keep_id, r.kept, r.group_size) for r in exact_duplicates(rows).collect()))
    assert got == [(-1, 3, False, 4), (3, 3, False, 4), (3, 3, True, 4), (9, 3, False, 4)]
    # One id with two equally long forms of a text: one row stays, the one with the smaller number.
    rows = spark.createDataFrame([(5, "a b", 8), (5, "ab ", 4), (5, "a", 1)], "doc_id long, text string, number long")
    got = {r.row: r.kept for r in exact_duplicates(rows, row_col="number").collect()}
    assert got == {8: False, 4: True, 1: True}


def brute_places(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                   if words[i:i + len(phrase.split())] == phrase.split()]


def test_license_phrases_equal_brute_force(spark):
    pick = random.Random(4)
    some = ["gnu", "General", "public", "LICENSE", "apache", "License", "cc", "by", "mit", "é", "7", "the", "K"]
    seps = [" ", "  ", "-", ".\n", " ", ""]
    texts = [None, "", "...", "MIT License" * 2, "word " * 50_000 + "cc-by"]
    texts += ["".join(w + pick.choice(seps) for w in pick.choices(some, k=pick.randint(0, 40))) for _ in range(400)]
    got = {r.doc_id: r for r in license_scan(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words, places = brute_places(text)
        r = got[i]
        assert (r.n_words, r.n_base) == (len(words), len(places)), text
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(",")))
        assert 0 <= r.score <= 1 and (r.score == 1 or not places)


def test_notices_with_changed_words(spark):
    notice = ("Redistribution and use in source and binary forms, with or without any modification, are permitted"
              " provided that the following conditions are met")
    part = "in source and binary forms with or "        # repeats of a part are no notice
    texts = [notice, part * 9, notice.replace("source", "code").replace("forms", "form").replace("conditions", "terms"), "Licensed under CC BY-NC 4.0.", "GNU General Public License, version 3", "plain text", None]
    got = {r.doc_id: r.labels for r in license_scan(frame(spark, texts)).collect()}
    assert got == {0: "bsd", 1: "", 2: "", 3: "cc-by,cc-by-nc-4.0", 4: "gpl,gpl-3", 5: "", 6: ""}


def test_licenses_of_odd_tables(spark):
    assert license_scan(frame(spark, ["x"]).limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "mit license"), (3, "a"), (3, "a")], "doc_id long, text string")
    assert sorted(r.n_words for r in license_scan(rows).collect()) == [1, 1, 2]
    assert license_scan(rows, phrases={}, notices={}).filter("score = 0").count() == 3
