"""Language and quality models by accuracy on texts that training never saw. All
texts are made up from a few syllables of each kind."""

import random

from pyspark.sql import functions as F

from casebook.llm.language import fit_language_model, identify_languages
from casebook.llm.quality import fit_quality_model, score_quality

SYLLABLES = {
    "en": "the ing and er ough th wh ight ly ness".split(),
    "de": "der sch ung ein ich keit ß ö ver heit".split(),
    "fr": "eau les ç é tion eux qui oir è ment".split(),
    "es": "ñ el ción os ar que í ll ado mente".split(),
    "it": "gli zione il che ò ezza ere ia tt ino".split(),
}


def sentence(pick, lang, words):
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 3))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    pick = random.Random(1)
    rows = [(i, sentence(pick, lang := pick.choice(list(SYLLABLES)), pick.randint(5, 60)), lang, 0.5) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = fit_language_model(docs.filter("doc_id % 4 != 2"), texts_a_language=100)
    got = identify_languages(docs, model).join(docs.select("doc_id", "lang"), "doc_id").filter("doc_id % 4 = 2")
    assert got.filter("lang = lang_pred AND score BETWEEN 0.5 AND 1").count() >= 0.97 * got.count()


def test_languages_of_odd_rows(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 … 🙂!", None), (3, "12 … 🙂!", "de"), (None, "the", "en"), (5, "漢字", "en"),
            (6, "the " * 60_000, "en"), (7, "ein", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify_languages(docs, fit_language_model(docs)).collect()
    assert len(got) == len(rows)
    und = {r.doc_id for r in got if r.lang_pred == "und"}
    assert und == {1, 2, 3} and all(0 <= r.score <= 1 for r in got)
    nothing = fit_language_model(docs.limit(0))
    assert identify_languages(docs, nothing).filter("lang_pred = 'und' AND score = 0").count() == len(rows)
    assert identify_languages(docs.limit(0), nothing).count() == 0


def test_quality_of_unseen_texts(spark):
    pick = random.Random(2)
    rows = []
    for i in range(1500):
        text, good = sentence(pick, "en", pick.randint(20, 80)), int(pick.random() < 0.7)
        if not good:
            text = pick.choice([" ".join(w for w in text.split()[:9] for _ in range(9)), text.upper().replace(" ", "!! "),
                                text.replace(" ", " | ")])
        rows.append((i, text, good))
    docs = spark.createDataFrame(rows, "doc_id long, text string, good int")
    labels = docs.select("doc_id", F.col("good").alias("quality")).filter("doc_id % 5 < 2")
    train = "doc_id % 3 != 1"
    scores = score_quality(docs, fit_quality_model(docs.filter(train), labels.filter(train)))
    unseen = scores.join(docs.select("doc_id", "good"), "doc_id").filter("doc_id % 3 = 1")
    assert unseen.filter("predicted = good").count() >= 0.95 * unseen.count()


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a"), (4, "b " * 60_000), (4, "b"), (4, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1), (4, 1), (9, 0)], "doc_id long, quality int")
    for marked in (labels, labels.limit(0)):
        got = score_quality(docs, fit_quality_model(docs, marked)).collect()
        assert len(got) == 6 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert score_quality(docs.limit(0), fit_quality_model(docs.limit(0), labels)).count() == 0
