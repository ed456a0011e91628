"""Draw the documents that look most like a target corpus, by importance resampling.

Runs of words are hashed into buckets. A bucket's gain is the logarithm of how much more frequent
it is in the target texts than in the documents. The sum of a document's gains, with Gumbel noise
added, is its score, and the highest scores are a draw without replacement by importance.

The last score drawn is found without sorting all documents. Every partition reports the median of
the keys that may still be the last. The median of these medians, weighted by how many keys each
stands for, has at least a quarter of all keys on either side, and a count says which side can go.
Only the documents drawn are sorted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import stored
from larder.operators.ids import number_rows

BUCKETS = 10_000
# Words are runs of digits, letters a to z and characters beyond ASCII.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Drawn documents come in this order: highest score, smallest id, first stored.
_KEY = ["below", "id", "row"]


def text_buckets(text: str | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``longest`` words."""
    words = _WORD.findall((text or "").encode("utf-8", "surrogatepass").translate(_LOWER))
    runs = words + [b" ".join(words[i:i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets


def bucket_counts(texts: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for frame in frames:
            for text in frame["text"]:
                total += np.bincount(text_buckets(text, longest, buckets)[1], minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    sums = (texts.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())  # at most a row per bucket
    counts = np.zeros(buckets, np.int64)
    counts[sums["bucket"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of target share over source share, with one added to each count."""
    n = len(source)
    share = (target + 1.0) * (source.sum() + n) / ((source + 1.0) * (target.sum() + n))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def _score(gains: np.ndarray, longest: int, seed: int):
    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [text_buckets(t, longest, len(gains)) for t in frame.pop("text")]
            weight = np.array([gains[b].sum() for _, b in found], np.int64)
            draw = np.array([int(sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16) for name in frame.pop("name")])
            noise = np.floor(-1000 * np.log(-np.log((draw + 0.5) / 2**32))).astype(np.int64)
            yield frame.assign(n_words=[n for n, _ in found], n_features=[len(b) for _, b in found],
                               weight=weight, score=weight + noise)
    return score


def _medians(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Size and lower median of a partition's keys on each side of the pivot."""
    for after, keys in pd.concat([pd.DataFrame(columns=["after", *_KEY]), *frames]).groupby("after"):
        yield keys.sort_values(_KEY).iloc[[(len(keys) - 1) // 2]].assign(n=len(keys))


def key_at(keys: DataFrame, k: int) -> tuple[int, int, int]:
    """The ``k``-th smallest key, from 1, of a table of different keys ``below``, ``id`` and ``row``."""
    key, pivot = F.struct(*_KEY), None
    while True:
        after = key > _literal(pivot) if pivot else F.lit(True)
        # At most two rows per partition reach the driver.
        medians = (keys.select(after.alias("after"), *_KEY)
                   .mapInPandas(_medians, "after boolean, below long, id long, row long, n long").toPandas())
        upto = int(medians.loc[~medians["after"], "n"].sum())
        side = k > upto
        if pivot:
            keys = keys.where(after if side else ~after)
        k -= upto if side else 0
        kept = medians[medians["after"] == side].sort_values(_KEY)
        weight = kept["n"].cumsum().to_numpy()
        pivot = tuple(int(x) for x in kept[_KEY].iloc[np.searchsorted(2 * weight, weight[-1])])
        if weight[-1] == 1:
            return pivot


def _literal(key: tuple[int, int, int]) -> Column:
    return F.struct(*[F.lit(x).cast("long").alias(c) for c, x in zip(_KEY, key)])


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
             buckets: int = BUCKETS, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_features`` (runs of words), ``weight`` (sum of their gains), ``score`` (with
    noise) and ``rank`` for every row of ``docs``; ``rank`` is null for rows that are not drawn.

    ``percent`` of the rows with at least ``min_words`` words are drawn, rounded down, those with
    the highest scores, where ties go to the smaller id. The noise depends on ``seed`` and the id
    alone. Null and empty texts have no runs and weigh 0. Repeated rows are drawn separately; a
    null id comes last. Other columns are ignored. Without target texts every bucket counts as
    equally frequent there. An empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, text_col, longest, buckets))
    doc_id = F.col(id_col).cast("long")
    scored = stored(docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id.cast("string"), F.lit("")).alias("name"),
                                F.col(text_col).alias("text"))
                    .mapInPandas(_score(gains, longest, seed), "doc_id long, n_words long, n_features long, weight long, score long")
                    .withColumn("row", F.monotonically_increasing_id()))
    keys = scored.withColumns({"below": -F.col("score"), "id": F.coalesce("doc_id", F.lit((1 << 63) - 1)),
                               "long_enough": F.col("n_words") >= min_words})
    drawn = F.lit(False)
    size = keys.where("long_enough").count() * percent // 100
    if size:
        drawn = F.col("long_enough") & (F.struct(*_KEY) <= _literal(key_at(keys.where("long_enough"), size)))
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = number_rows(keys.where(drawn), _KEY, "rank")
    return ranked.select(*columns, "rank").unionByName(keys.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def resembling_benchmark(spark, sf_dir: str) -> DataFrame:
    """Draw a tenth of the documents by their likeness to the benchmark texts."""
    return resample(*[spark.read.parquet(f"{sf_dir}/{table}.parquet") for table in ("documents", "benchmark")])
