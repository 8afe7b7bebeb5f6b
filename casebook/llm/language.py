"""Language identification in two steps: family first, then the language.

Languages of one family share letters and endings, so a model of all languages at
once spends its effort on the easy differences. Here a first set of linear support
vector machines tells families apart, and within each family one machine per pair
of languages decides by vote.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm.ngrams import root_shares, run_counts, text_chunks
from casebook.llm.samples import bounded_texts
from casebook.llm.textbytes import LETTER

#: Language codes by family. A language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "baltic": ("lt", "lv"),
}
UNKNOWN = "und"
#: Most texts of one language that training reads.
TEXTS_A_LANGUAGE = 1500

_DIMS, _ORDERS = 4096, (1, 2, 3)
_FOLD = np.full(256, 0x20, np.uint8)
_FOLD[LETTER] = np.flatnonzero(LETTER)
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return root_shares(run_counts(data, offsets, _DIMS, _ORDERS, _FOLD))


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, rounds: int = 150) -> np.ndarray:
    """Weights (bias last) of a linear support vector machine with squared hinge
    loss, classes weighted equally, by accelerated gradient descent."""
    sign = np.where(positive, 1, -1).astype(np.float32)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1] + 1, np.float32)
    for k in range(rounds):
        slack = np.maximum(0, 1 - sign * (x @ ahead[:-1] + ahead[-1])) * sign * weight
        slope = np.append(-2 * (slack @ x) + penalty * ahead[:-1], -2 * slack.sum()).astype(np.float32)
        step = ahead - slope / 4        # vectors have length 1, so 4 bounds the curvature
        ahead, w = step + (step - w) * (k / (k + 3)), step
    return w


@dataclass
class Vote:
    """One-versus-one machines over some classes, as columns of one matrix."""

    classes: list[str]
    columns: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray, classes: list[str]) -> Vote:
        columns = []
        for a, b in combinations(classes, 2):
            rows = np.flatnonzero((labels == a) | (labels == b))
            columns.append(fit_svm(x[rows], labels[rows] == a))
        return cls(classes, columns)

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Winning class number of each row, and how sure it is (0 to 1)."""
        k = len(self.classes)
        if k == 1:
            return np.zeros(len(x), int), np.ones(len(x))
        w = np.stack(self.columns, 1)
        margin = x @ w[:-1] + w[-1]
        table = np.full((len(x), k, k), np.inf)
        for column, (a, b) in enumerate(combinations(range(k), 2)):
            table[:, a, b], table[:, b, a] = margin[:, column], -margin[:, column]
        wins = (table > 0).sum(2) + np.tanh(table.min(2)) / 2
        best = wins.argmax(1)
        return best, 1 / (1 + np.exp(-4 * table[np.arange(len(x)), best].min(1)))


@dataclass
class LanguageModel:
    families: Vote
    languages: dict[str, Vote]
    #: Certainty that 999 of 1000 texts of a known language reach.
    usual: float = 0.0

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and certainty of every text."""
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for row, end, data, offsets in text_chunks(texts):
            letters = np.concatenate(([0], np.cumsum(LETTER[data])))[offsets]
            ascii_ = np.concatenate(([0], np.cumsum(LETTER[data] & (data < 0x80))))[offsets]
            some, plain = np.diff(letters) > 0, np.diff(ascii_) > 0
            for i in np.flatnonzero(some & ~plain):     # signs beyond ASCII are no letters
                some[i] = any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")))
            if not self.families.classes or not some.any():
                continue
            x = features(data, offsets)
            family, sure = self.families.decide(x)
            for k, name in enumerate(self.families.classes):
                at = np.flatnonzero((family == k) & some)
                if len(at):
                    vote = self.languages[name]
                    best, also = vote.decide(x[at])
                    for i, b in zip(at.tolist(), best.tolist(), strict=True):
                        names[row + i] = vote.classes[b]
                    scores[row + at] = np.minimum(sure[at], also)
        return names, scores


def _family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def fit_language_model(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                       texts_a_language: int = TEXTS_A_LANGUAGE) -> LanguageModel:
    """Learn from texts with a language. At most `texts_a_language` whole texts of
    each are read, chosen by a hash of their ids; rows without a text, an id or a
    language are left out. Without any rows the model answers `und`."""
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    known = known.filter("id IS NOT NULL AND text IS NOT NULL AND label IS NOT NULL")
    rows = bounded_texts(known, known, texts_a_language, per="label").select("text", "label").toArrow()
    labels = np.array(rows["label"].to_pylist(), object)
    x = [features(data, offsets) for chunk in rows["text"].chunks for _, _, data, offsets in text_chunks(chunk)]
    x = np.concatenate(x) if x else np.zeros((0, _DIMS), np.float32)
    family = np.array([_family(name) for name in labels], object)
    families = sorted(set(family))
    model = LanguageModel(Vote.fit(x, family, families), {
        f: Vote.fit(x[family == f], labels[family == f], sorted(set(labels[family == f]))) for f in families})
    names, scores = model.predict(rows["text"].combine_chunks())
    lettered = scores[np.array(names, object) != UNKNOWN]
    model.usual = float(np.quantile(lettered, 0.001)) if len(lettered) else 0.0
    return model


def language_of(text: Column, model: LanguageModel) -> Column:
    """struct<lang_pred, score>: language of a text column and its certainty (0 to 1)."""
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])
    return F.arrow_udf(predict, "lang_pred string, score double")(text)


def identify_languages(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row from its whole text.

    A null text, or one without a letter, is `und` with score 0. Repeated rows get
    the same answer, and an empty table gives no rows."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), language_of(F.col(text_col), model).alias("found"))
    return rows.select("doc_id", "found.*")
