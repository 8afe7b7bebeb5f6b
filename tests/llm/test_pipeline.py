"""The corpus pipeline keeps one clean copy of each text. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SYLLABLES = {"en": "the ing and er ough th wh ight ly ness".split(), "fr": "eau les ç é tion eux qui oir è ment".split()}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    pick, rows = random.Random(4), []
    for i in range(900):
        lang = pick.choice(list(SYLLABLES))
        words = ["".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(pick.randint(60, 120))]
        text = " ".join(words)
        if i % 6 == 5:
            text = text.upper().replace(" ", "!! ")
        rows.append((i, text, lang))
    clean = [r for r in rows if r[0] % 6 != 5]
    rows += [(1000 + i, clean[i][1], "en") for i in range(30)]
    rows += [(2000 + i, clean[40 + i][1] + " one more", "en") for i in range(30)]
    rows += [(3000, None, "en"), (3001, "", None), (3002, "123 456", "en"), rows[0]]
    path = tmp_path_factory.mktemp("tables")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.withColumns({"source": F.lit("s"), "n_chars": F.length("text").cast("long")}).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 6 != 5)) for i in range(900) if i % 2], "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet")
    return str(path), {r[0] for r in clean}


def test_pipeline_keeps_one_clean_copy(spark, root):
    path, clean = root
    ids = [r.doc_id for r in corpus_pipeline.run(spark, path).filter("piece = 0").select("doc_id").collect()]
    assert len(ids) == len(set(ids))
    assert {i for i in ids if i < 1000} <= clean
    # An equal text stays once, under its smallest id; a longer near copy falls away too.
    assert len(ids) >= 0.97 * len(clean) and max(ids) < 2000


def test_stages_keep_the_columns(spark, root):
    path, _ = root
    docs = spark.read.parquet(f"{path}/documents.parquet").limit(50)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, path).columns == docs.columns
        assert stage(spark, docs.limit(0), path).count() == 0


def test_texts_without_an_id_of_their_own_stay(spark, root):
    def left(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        return sorted(((r.doc_id, r.text) for r in stage(spark, docs, root[0]).collect()), key=str)

    words = [f"w{i}" for i in range(200)]
    base = " ".join(words)
    # The row without an id is the longest of its group of equal texts.
    rows = [(None, "only here"), (None, "same  text"), (1, "same text"), (2, "same text"), (7, "same text"), (7, "other text")]
    assert left(corpus_pipeline.one_of_equal_texts, rows) == [(7, "other text"), (None, "only here"), (None, "same  text")]
    rows = [(None, "only here"), (None, base + " a"), (None, base + " b"), (7, "other text"), (7, " ".join(words[::-1])),
            (8, " ".join(words[::-1]) + " a")]
    got = left(corpus_pipeline.one_of_near_duplicates, rows)
    assert [i for i, _ in got] == [7, 7, None, None] and (None, "only here") in got


def test_documents_stay_where_no_language_is_known(spark, root):
    rows = [(1, "some words", None), (2, None, None), (3, "12 34", None), (4, "\u00e9", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, root[0]).collect()) == [1, 4]
