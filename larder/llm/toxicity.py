"""Toxicity by a classifier chain.

The labelled categories are predicted one after the other, each by a logistic regression on
the document's words and on the probabilities of the categories before it. In training, those
probabilities come from models that have not seen the document (out-of-fold), so that a later
model learns how far an earlier one can be trusted on new text.

The models learn from a bounded sample of labelled documents and use only the words whose link
to a category is beyond chance. A task fits them, so the driver gets the coefficients and never the
documents. Scoring is a column expression over all documents.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATEGORIES = ("quality", "toxic")
FOLDS = 3
MAX_LABELLED = 8192
# A word is used if it is this many standard deviations more or less common in a category.
MIN_DEVIATION = 4.5
MAX_WORDS = 1000


@dataclass(frozen=True)
class LinearModel:
    """Coefficients of hashed words, of the probabilities of earlier categories, and a constant."""
    words: dict[int, float]
    earlier: tuple[float, ...]
    constant: float


def hashed_words(text: Column) -> Column:
    """The different lower-case words and runs of other signs of a text as hashes; null has none."""
    return F.array_distinct(F.transform(
        F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"([\p{L}\p{N}]+|[^\p{L}\p{N}\s]+)"), F.lit(1)),
        lambda w: F.xxhash64(w)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _solve(times: Callable[[np.ndarray], np.ndarray], right: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients, without its matrix in memory."""
    x, rest = np.zeros_like(right), right
    ahead = rest / diagonal
    size = first = rest @ ahead
    for _ in range(10 * len(right)):
        if size <= 1e-16 * first:
            break
        change = times(ahead)
        far = size / (ahead @ change)
        x, rest = x + far * ahead, rest - far * change
        scaled = rest / diagonal
        size, before = rest @ scaled, size
        ahead = scaled + size / before * ahead
    return x


class _Sample:
    """Labelled documents as pairs of a row and a word number."""

    def __init__(self, words: list[np.ndarray]):
        self.rows = np.repeat(np.arange(len(words)), [len(w) for w in words])
        self.vocabulary, self.words = np.unique(
            np.concatenate(words) if words else np.zeros(0, np.int64), return_inverse=True)

    def fit(self, use: np.ndarray, earlier: np.ndarray, y: np.ndarray) -> tuple[LinearModel, np.ndarray]:
        """Fit on the rows in ``use``; also the probabilities of all rows."""
        share = y[use].mean() if use.any() else 0.0
        if not 0 < share < 1:
            return LinearModel({}, (0.0,) * earlier.shape[1], 30.0 if share else -30.0), np.full(len(y), share)
        own = use[self.rows]
        seen = np.bincount(self.words[own], minlength=len(self.vocabulary))
        hits = np.bincount(self.words[own], y[self.rows[own]], minlength=len(self.vocabulary))
        n = use.sum()
        spread = np.sqrt(np.maximum(seen * (1 - seen / n), 1e-9) * share * (1 - share))
        deviation = np.where(seen >= 3, np.abs(hits - seen * share) / np.maximum(spread, 0.5), 0)
        chosen = np.argsort(-deviation, kind="stable")[:MAX_WORDS]
        chosen = chosen[deviation[chosen] >= MIN_DEVIATION]
        column = np.full(len(self.vocabulary), -1)
        column[chosen] = np.arange(len(chosen))
        known = column[self.words] >= 0
        rows, columns, k = self.rows[known], column[self.words[known]], len(chosen)
        dense = np.column_stack([earlier, np.ones(len(y))])

        def scores(w):
            return np.bincount(rows, w[columns], len(y)) + dense @ w[k:]

        def totals(of_rows, dense=dense):
            return np.r_[np.bincount(columns, of_rows[rows], k), dense.T @ of_rows]

        # Newton's method; both answers weigh the same in total, small coefficients are preferred.
        weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share)) * use
        penalty = np.r_[np.full(k + earlier.shape[1], 1.0), 1e-6]
        w = np.zeros(len(penalty))
        for _ in range(25):
            p = _sigmoid(scores(w))
            curve = weight * p * (1 - p)
            step = _solve(lambda v: totals(curve * scores(v)) + penalty * v, totals(weight * (p - y)) + penalty * w,
                          totals(curve, dense**2) + penalty)
            w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
            if np.abs(step).max() < 1e-6:
                break
        return LinearModel(dict(zip(self.vocabulary[chosen].tolist(), w.tolist())),
                           tuple(w[len(chosen):-1].tolist()), float(w[-1])), _sigmoid(scores(w))


def _fit_chain(rows: pd.DataFrame, categories: tuple[str, ...]) -> pd.DataFrame:
    """One model per category, in order, from rows with a label for each and hashed ``words``."""
    sample = _Sample([np.asarray(w, np.int64) for w in rows["words"]])
    fold = np.arange(len(rows)) % FOLDS
    earlier, models = np.zeros((len(rows), 0)), []
    for category in categories:
        y = rows[category].to_numpy(float)
        models.append(sample.fit(fold >= 0, earlier, y)[0])
        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            unseen[fold == k] = sample.fit(fold != k, earlier, y)[1][fold == k]
        earlier = np.column_stack([earlier, unseen])
    return pd.DataFrame([(n, list(m.words), list(m.words.values()), list(m.earlier), m.constant) for n, m in enumerate(models)],
                        columns=["place", "words", "weights", "earlier", "constant"])


def train_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES,
                id_col: str = "doc_id", text_col: str = "text",
                max_labelled: int = MAX_LABELLED) -> list[LinearModel]:
    """One model per category, in order, from 0/1 columns of ``labels``.

    At most ``max_labelled`` labelled documents are used, those with the smallest hashes of
    their ids; rows with a null label are left out. Without labels the probabilities are 0."""
    chosen = (labels.select(F.col(id_col).alias("doc_id"), *[F.col(c).cast("int") for c in categories])
              .dropna().groupBy("doc_id").agg(*[F.max(c).alias(c) for c in categories])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = (texts.join(F.broadcast(chosen), "doc_id")
            .select("doc_id", *categories, hashed_words(F.col("text")).alias("words"))
            .orderBy("doc_id").limit(max_labelled))

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = list(frames)
        if sample:
            yield _fit_chain(pd.concat(sample), categories)

    fitted = rows.coalesce(1).mapInPandas(
        fit, "place int, words array<long>, weights array<double>, earlier array<double>, constant double").toPandas()
    if fitted.empty:
        fitted = _fit_chain(pd.DataFrame(columns=[*categories, "words"]), categories)
    return [LinearModel(dict(zip(map(int, m.words), map(float, m.weights))), tuple(map(float, m.earlier)), float(m.constant))
            for m in fitted.sort_values("place").itertuples()]


def probability(model: LinearModel, words: Column, earlier: list[Column]) -> Column:
    """The model's probability for a document with these hashed words."""
    total = F.lit(model.constant)
    if model.words:
        # One literal for all words: one for each would fill the driver's memory with plan nodes.
        pairs = F.lit(json.dumps([{"word": w, "weight": c} for w, c in model.words.items()]))
        coefficients = F.map_from_entries(F.from_json(pairs, "array<struct<word: bigint, weight: double>>"))
        known = F.array_intersect(words, F.map_keys(coefficients))
        total = total + F.aggregate(known, F.lit(0.0), lambda a, w: a + coefficients[w])
    for weight, p in zip(model.earlier, earlier):
        total = total + weight * p
    return 1 / (1 + F.exp(-total))


def score_toxicity(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES,
                   id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` with the probability ``p_<category>`` of each category and ``is_toxic``, which
    says whether that of the last one exceeds ``threshold``.

    A null or empty text is judged like one without any known word. Repeated rows are judged
    alike. Columns of ``docs`` stay, but for those with one of the new names, which are
    replaced."""
    models = train_chain(docs, labels, categories, id_col, text_col)
    added = [f"p_{c}" for c in categories]
    kept = [c for c in docs.columns if c not in [*added, "is_toxic"]]
    rows = docs.select(F.struct(*kept).alias("row"), hashed_words(F.col(text_col)).alias("words"))
    for n, (name, model) in enumerate(zip(added, models)):
        rows = rows.withColumn(name, probability(model, F.col("words"), [F.col(c) for c in added[:n]]))
    return rows.withColumn("is_toxic", F.col(added[-1]) > threshold).select("row.*", *added, "is_toxic")


def toxicity(spark, sf_dir: str) -> DataFrame:
    """Judge every document by a chain trained on the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_toxicity(docs.select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/labels.parquet")).drop("text")
