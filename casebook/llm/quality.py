"""Text quality learned from positive and unlabelled texts.

Only good texts are marked with trust; everything else on the web is a mixture.
The classifier minimises the non-negative unbiased risk: with the share `prior` of
good texts, the loss on bad texts is the loss on unlabelled texts less the part
that good ones cause, and that difference is kept from falling below zero, which
would mean that the model has learned the sample by heart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.llm.ngrams import root_shares, run_counts, text_chunks
from casebook.llm.samples import bounded_texts
from casebook.llm.textbytes import span_hashes, word_spans

#: Most texts of each kind (trusted, unlabelled) that training reads.
TEXTS_A_KIND = 6000

_DIMS, _ORDERS = 2048, (1, 2, 3)


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shares of short byte runs, and how often a word repeats the one before it."""
    starts, ends = word_spans(data, offsets)
    first = np.searchsorted(starts, offsets)
    same = np.zeros(len(starts) + 1)
    if len(starts) > 1:
        words = span_hashes(data, starts, ends)
        same[1:-1] = words[1:] == words[:-1]
        same[first[first < len(starts)]] = 0        # the first word of a text follows none
    upto = np.concatenate(([0], np.cumsum(same)))
    share = np.diff(upto[first]) / np.maximum(np.diff(first), 1)
    style = np.stack([np.sqrt(share), share > 0.02, np.full(len(share), 0.1)], 1).astype(np.float32)
    return np.concatenate([root_shares(run_counts(data, offsets, _DIMS, _ORDERS)), style], 1)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability-like quality of every text."""
        out = [features(data, offsets) @ self.weights + self.bias for _, _, data, offsets in text_chunks(texts)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate(out) if out else np.zeros(0), -30, 30).astype(float)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, *, steps: int = 800,
                            batch: int = 512, rate: float = 0.05, decay: float = 1e-4, seed: int = 7) -> QualityModel:
    """Minimise the non-negative unbiased risk with the sigmoid loss (Adam)."""
    rng = np.random.default_rng(seed)
    w = np.zeros(positive.shape[1] + 1, np.float32)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for t in range(1, steps + 1):
        p = positive[rng.integers(0, len(positive), min(batch, len(positive)))]
        u = unlabelled[rng.integers(0, len(unlabelled), min(batch, len(unlabelled)))]
        sp, su = sigmoid(p @ w[:-1] + w[-1]), sigmoid(u @ w[:-1] + w[-1])
        dp, du = sp * (1 - sp) / len(p), su * (1 - su) / len(u)
        # Loss of calling x good is 1 - s(x), of calling it bad s(x).
        if su.mean() - prior * sp.mean() >= 0:
            gp, gu = -2 * prior * dp, du
        else:       # the risk on bad texts has gone negative: step back from it
            gp, gu = prior * dp, -du
        slope = np.append(gp @ p + gu @ u + decay * w[:-1], gp.sum() + gu.sum()).astype(np.float32)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope ** 2
        pace = rate * (1.02 - t / steps)
        w = w - pace * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-8)
    return QualityModel(w[:-1].astype(np.float32), float(w[-1]))


def _matrix(texts: pa.ChunkedArray) -> np.ndarray:
    parts = [features(data, offsets) for chunk in texts.chunks for _, _, data, offsets in text_chunks(chunk)]
    return np.concatenate(parts) if parts else np.zeros((0, _DIMS + 3), np.float32)


def fit_quality_model(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", texts_a_kind: int = TEXTS_A_KIND) -> QualityModel:
    """Learn from the texts of `docs`, of which `labels` marks some as good (1).

    Good texts are the trusted positives, all texts the unlabelled ones; at most
    `texts_a_kind` whole texts of each are read, chosen by a hash of their ids. The
    class prior is the share of good rows among the labelled ones. Null ids, texts
    and labels are left out. Without a good text every text scores 0.5."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL")
    marked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("good")).filter("good IS NOT NULL")
              .join(texts.select("id"), "id", "left_semi"))
    prior = marked.agg(F.avg(F.col("good").cast("double"))).first()[0] or 0.0
    positive = _matrix(bounded_texts(texts, marked.filter("good = 1"), texts_a_kind).select("text").toArrow()["text"])
    unlabelled = _matrix(bounded_texts(texts, texts, texts_a_kind).select("text").toArrow()["text"])
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(_DIMS + 3, np.float32), 0.0)
    return fit_positive_unlabelled(positive, unlabelled, prior)


def quality_of(text: Column, model: QualityModel) -> Column:
    """Quality (0 to 1) of a text column."""
    return F.arrow_udf(lambda texts: pa.array(model.score(texts)), "double")(text)


def score_quality(docs: DataFrame, model: QualityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from a score of 0.5) of every row.

    Whole texts are scored; a null text scores as an empty one. Repeated rows get
    the same score, and an empty table gives no rows."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), quality_of(F.col(text_col), model).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
