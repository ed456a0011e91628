"""Pack tokenised documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared
piece lengths). Pieces are placed longest first. Of the open sequences that have room in every
capacity, a piece goes to the one whose remaining room, as a weighted vector, is then smallest.

Token ids are made with tiktoken from the vocabulary of a ``tokenizers`` file. They are the
same, at several times the speed.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common import stored

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 8192
# Smaller where an order is kept, as pieces of a group change places.
ORDERED_GROUP_PIECES = 1024
# The share of tokens, documents and attention cost in a sequence's remaining room.
WEIGHTS = (1.0, 0.01, 0.01)

# How the vocabulary's tokenizer splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer in the JSON file at ``path``."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # Byte-level vocabularies write each byte as a visible character: printable ones as
    # themselves, the others, in order, as the characters from 256 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _tokenize(file: str, size: int):
    def tokenize(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(SparkFiles.get(file))
        for frame in frames:
            rows = []
            for doc_id, text, place in zip(frame["doc_id"], frame["text"], frame["place"]):
                ids = np.array([*encoding.encode(text or "", allowed_special="all"), 0], "<u4")
                first = len(ids) % size or size
                starts = [0, *range(first, len(ids), size)]
                rows += [(doc_id, n, a, b - a, zlib.crc32(ids[a:b]), place)
                         for n, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "place"])
    return tokenize


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``capacity`` in tokens, documents and cost."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room = np.empty((len(lengths), 3))
    used, still_open = 0, np.zeros(0, np.int64)
    smallest = lengths.min(initial=1)
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2])
        left = room[still_open] - need
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if len(fits):
            best = fits[np.argmin((np.square(left[fits] / capacity) * weights).sum(axis=1))]
            b = still_open[best]
        else:
            b, used = used, used + 1
            room[b] = capacity
            still_open = np.append(still_open, b)
            best = len(still_open) - 1
        bins[i], offsets[i] = b, capacity[0] - room[b, 0]
        room[b] -= need
        if room[b, 0] < smallest or room[b, 1] < 1:
            still_open = np.delete(still_open, best)
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer_path: str, tokens: int = SEQUENCE_TOKENS,
                   max_documents: int | None = None, max_attention: int | None = None,
                   id_col: str = "doc_id", text_col: str = "text", order: Column | None = None) -> DataFrame:
    """Place every document in sequences of at most ``tokens`` tokens.

    A document is its token ids and a final id 0. Longer ones are cut into full pieces, where
    the first may be shorter. Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start``
    (in the document), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (in the
    sequence). ``max_documents`` and ``max_attention`` limit pieces and attention cost of a
    sequence; by default they never bind. A full piece has a sequence of its own.

    A null or empty text is a single id 0. Repeated rows are packed separately. Other columns
    are ignored. An empty table gives an empty result. Pieces are packed in random groups of
    about ``GROUP_PIECES``, each in one task, which costs at most a part of a sequence each.

    With ``order``, an integer for each row, the sequences are numbered in that order: groups are
    ``ORDERED_GROUP_PIECES`` consecutive pieces, full ones included, and the sequences of a group
    follow the mean place of their pieces.
    """
    ordered = order is not None
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    pieces = stored(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                    (order if ordered else F.lit(0)).cast("long").alias("place"))
        .mapInPandas(_tokenize(os.path.basename(tokenizer_path), tokens),
                     "doc_id long, piece int, start long, length long, ids_crc32 long, place long")
        .transform(lambda df: df.orderBy("place", "doc_id", "piece") if ordered else df).drop("place")
        .withColumn("row", F.monotonically_increasing_id()))
    full = F.col("length") == tokens
    groups = pieces.where(~full).count() // GROUP_PIECES + 1
    capacity = np.array([tokens, max_documents or tokens, max_attention or tokens**2], float)
    if capacity[2] < tokens**2:
        full = F.lit(False)  # even a full piece has to be within the limit
        pieces = pieces.withColumn("length", F.when(F.col("length") ** 2 <= float(capacity[2]), F.col("length"))
                                   .otherwise(F.raise_error(F.lit("a piece exceeds max_attention"))))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("row", ignore_index=True) if ordered else frame
        bins, offsets = best_fit(frame["length"].to_numpy(), capacity, np.array(WEIGHTS))
        if ordered:
            place = np.bincount(bins, np.arange(len(bins))) / np.bincount(bins)
            bins = np.argsort(np.argsort(place, kind="stable"))[bins]
        return frame.assign(sequence_id=frame["group"] * (1 << 32) + bins, offset=offsets).drop(columns=["group", "row"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    if ordered:
        # A row's number has its partition in the upper bits and its place there in the lower 33.
        numbered = pieces.withColumn("part", F.shiftright("row", 33))
        earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        starts = numbered.groupBy("part").agg(F.count("*").alias("n")).select(
            "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
        at = F.col("first") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
        return (numbered.join(F.broadcast(starts), "part")
                .withColumn("group", F.floor(at / ORDERED_GROUP_PIECES)).drop("part", "first")
                .groupBy("group").applyInPandas(pack, schema))
    packed = (pieces.where(~full).withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
              .groupBy("group").applyInPandas(pack, schema))
    alone = pieces.where(full).withColumns(
        {"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("long")}).drop("row")
    return packed.unionByName(alone)


def packed_sequences(spark, sf_dir: str) -> DataFrame:
    """Pack all documents with the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
