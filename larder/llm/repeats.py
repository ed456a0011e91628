"""Remove long passages that occur more than once in a corpus, byte by byte.

Every string of a given length (400 bytes unless told otherwise) that also starts elsewhere is
found, in three steps.

1. Of the shorter strings inside a window of that length, the one with the smallest hash is its
   anchor. Equal windows have equal anchors at equal places, so only windows whose anchor occurs
   again can repeat. Neighbouring windows with one anchor form a snippet.
2. Snippets of the same anchor are compared as suffixes of a text; the suffixes of a snippet that
   occurs more than once count twice. Each shard of snippets gets its Burrows-Wheeler transform. The
   transforms are merged by refining their interleave: a pass over the merged transform sorts all
   suffixes by one more symbol, without comparing them again. Suffixes that are still together
   after the whole length are repeats. A symbol is a fifth of it, so five passes are enough.
3. What repeats in a snippet is removed from all of its copies.

An anchor with more different snippets than one task should hold is settled by counting the
hashes of its windows instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import stored
from larder.llm.hashing import Hashes, mix

LENGTH = 400
BLOCKS = 5
SHARDS = 4
BUCKET_SNIPPETS = 2000
# Snippets of several anchors are merged together; arrays of this many stay in a processor's cache.
MERGED_SNIPPETS = 200
SEGMENT = 1 << 23
# Short texts are searched together, so many bytes at once.
JOINED = 1 << 16


def snippets(text: np.ndarray, inside: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """First and last window start of each snippet, the anchor's hash and the snippet's, of several
    texts in a row. ``inside`` says for each place whether the window from there ends in the same text."""
    n = len(text) - length + 1
    anchor_size = max(length - 250, length // BLOCKS)
    if n <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    hashes = Hashes(text)
    at = np.arange(len(text) - anchor_size + 1)
    grams = hashes(at, at + anchor_size)
    # The hash's upper bits and the place: the smallest value is the first smallest hash.
    marked = (grams >> np.uint64(24) << np.uint64(24)) | at.astype(np.uint64)
    width = length - anchor_size + 1
    padded = np.full(-(-len(marked) // width) * width, np.uint64(2**64 - 1))
    padded[:len(marked)] = marked
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & np.uint64((1 << 24) - 1)).astype(np.int64)
    # -1 parts the texts: no window starts at the end of one.
    anchor = np.r_[-1, np.where(inside[:n], anchor, -1), -1]
    new = anchor[1:] != anchor[:-1]
    first, last = np.flatnonzero(new[:-1] & inside[:n]), np.flatnonzero(new[1:] & inside[:n])
    anchor = anchor[first + 1]
    whole = mix(hashes(first, last + length) + (anchor - first).astype(np.uint64))
    return first, last, grams[anchor], whole


def _joined(frame: pd.DataFrame, length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Row, place and bytes of all texts, long ones in segments that overlap, some at a time."""
    some, size = [], 0
    for row, text in zip(frame["row"], frame["text"]):
        for at in range(0, max(len(text) - length + 1, 0), SEGMENT):
            some.append((row, at, text[at:at + SEGMENT + length - 1]))
            size += len(some[-1][2])
            if size >= JOINED:
                yield some
                some, size = [], 0
    if some:
        yield some


def _find_snippets(frames: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        parts = []
        for some in _joined(frame, length):
            rows, places, texts = zip(*some)
            sizes = np.array([len(t) for t in texts])
            ends = np.cumsum(sizes)
            inside = np.arange(ends[-1]) + length <= np.repeat(ends, sizes)
            first, last, anchor, whole = snippets(np.frombuffer(b"".join(texts), np.uint8), inside, length)
            of = np.searchsorted(ends, first, side="right")
            shift = np.array(places)[of] - (ends - sizes)[of]
            parts.append((np.array(rows)[of], first + shift, last + shift, anchor.view(np.int64), whole.view(np.int64)))
        if parts:
            yield pd.DataFrame(dict(zip(("row", "first", "last", "anchor", "whole"), map(np.concatenate, zip(*parts)))))


def _order(keys: np.ndarray) -> np.ndarray:
    """Stable order of small non-negative integers. Sorting them together with their places is
    several times faster than a stable argsort."""
    bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << bits | np.arange(len(keys))) & ((1 << bits) - 1)


def _ranks(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Ranks from 0 without gaps, given the order by ``keys``; equal keys share one."""
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(new, dtype=np.int32)
    return ranks


def _transform(symbol: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order and Burrows-Wheeler transform of one shard. ``follows`` is the suffix one
    symbol later, -1 for suffixes without symbols, which come first in their own order."""
    ends = np.flatnonzero(follows < 0)
    rank = symbol + len(ends)
    rank[ends] = np.arange(len(ends))
    order = _order(rank)
    rank = _ranks(order, rank)
    ahead = np.where(follows < 0, np.arange(len(symbol)), follows)
    while rank[order[-1]] < len(order) - 1:
        # Suffixes that are alone in their rank have their place; the others are sorted by what comes later.
        there = rank[order]
        tied = there[1:] == there[:-1]
        tied = np.flatnonzero(np.r_[tied, False] | np.r_[False, tied])
        some = order[tied]
        some = some[_order(rank[ahead[some]])]
        order[tied] = some[_order(rank[some])]
        rank = _ranks(order, rank, rank[ahead])
        ahead = ahead[ahead]
    before = np.full(len(symbol), -1, np.int32)
    inner = np.flatnonzero(follows >= 0)
    before[follows[inner]] = symbol[inner]
    return order, before[order]


def merge_transforms(transforms: list[np.ndarray], ends: list[int], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge shards' transforms: the shard of each suffix in merged order, and the common prefix
    of each with the one before it, in symbols, where ``depth`` stands for that or more.

    ``ends`` counts the suffixes without symbols; -1 in a transform marks a text's start."""
    shard = np.repeat(np.arange(len(transforms), dtype=np.uint8), [len(t) for t in transforms])
    of_ends = np.repeat(np.arange(len(transforms), dtype=np.uint8), ends)
    joined = np.concatenate(transforms)
    group = np.zeros(len(shard), np.int32)
    common = np.full(len(shard), depth, np.int32)
    for step in range(depth):
        merged = np.empty(len(shard), np.int32)
        merged[np.argsort(shard, kind="stable")] = joined
        going = np.flatnonzero(merged >= 0)
        going = going[_order(merged[going])]
        symbol, within = merged[going], group[going]
        new = np.ones(len(shard), bool)
        new[len(of_ends) + 1:] = (symbol[1:] != symbol[:-1]) | (within[1:] != within[:-1])
        shard = np.concatenate([of_ends, shard[going]])
        common[new & (common == depth)] = step
        group = np.cumsum(new, dtype=np.int32)
    return shard, common


def repeated_starts(texts: list[bytes], length: int = LENGTH, block: int = LENGTH // BLOCKS, shards: int = SHARDS,
                    copies: np.ndarray | None = None) -> list[np.ndarray]:
    """For each text, whether the ``length`` bytes from each place also start elsewhere. ``length``
    is a multiple of ``block``, the bytes of a symbol. ``copies`` says how often each text occurs."""
    sizes = np.array([len(t) + 1 for t in texts])
    begin = np.cumsum(sizes) - sizes
    # All texts are hashed as one, each with a byte after it; a symbol lies inside its text.
    hashes = Hashes(np.frombuffer(b"\0".join([*texts, b""]), np.uint8))
    at = np.flatnonzero(np.arange(sizes.sum()) + block < np.repeat(begin + sizes, sizes))
    symbol, follows = np.full(sizes.sum(), np.uint64(0)), np.full(sizes.sum(), -1)
    symbol[at], follows[at] = hashes(at, at + block), at + block
    symbol = _ranks(np.argsort(symbol), symbol)
    cuts = [*begin[::-(-len(texts) // shards)], sizes.sum()]
    orders, transforms, ends = [], [], []
    for a, b in zip(cuts, cuts[1:]):
        order, transform = _transform(symbol[a:b], np.where(follows[a:b] < 0, -1, follows[a:b] - a))
        orders.append(order + a)
        transforms.append(transform)
        ends.append(int((follows[a:b] < 0).sum()))
    shard, common = merge_transforms(transforms, ends, length // block)
    suffix = np.empty(len(shard), np.int64)
    suffix[np.argsort(shard, kind="stable")] = np.concatenate(orders)
    # Suffixes that start with the same whole string follow each other; their copies are counted together.
    first = np.flatnonzero(common < length // block)
    occurs = np.repeat(np.ones(len(texts), np.int64) if copies is None else copies, sizes)[suffix]
    again = np.repeat(np.add.reduceat(occurs, first) > 1, np.diff(first, append=len(suffix)))
    found = np.zeros(len(shard), bool)
    found[suffix] = again
    found &= np.arange(len(found)) + length < np.repeat(begin + sizes, sizes)
    return [found[b:b + s - 1] for b, s in zip(begin, sizes)]


def _spans(hit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of true values."""
    edge = np.diff(np.r_[0, hit.astype(np.int8), 0])
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1


def _compare(frame: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repeated runs of windows of each snippet. One that has copies counts twice."""
    hits = repeated_starts([*frame["snippet"]], length, length // BLOCKS, copies=1 + frame["copied"].to_numpy(np.int64))
    # No window starts at the end of a snippet, so runs do not reach into the next one.
    a, b = _spans(np.concatenate(hits))
    begin = np.cumsum([0, *map(len, hits)])
    row = np.searchsorted(begin, a, side="right") - 1
    return pd.DataFrame({"anchor": frame["anchor"].to_numpy()[row], "whole": frame["whole"].to_numpy()[row],
                         "a": a - begin[row], "b": b - begin[row]})


def _cut_snippets(frames: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    columns = ["anchor", "whole", "copied", "large", "snippet"]
    for frame in frames:
        rows, size = [], 0
        for text, places in zip(frame["text"], frame["places"]):
            rows += [(p["anchor"], p["whole"], p["copied"], p["large"], text[p["first"]:p["last"] + length]) for p in places]
            size += len(text)
            if size > SEGMENT:
                yield pd.DataFrame(rows, columns=columns)
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=columns)


def _windows(frames: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for r in frame.itertuples(index=False):
            at = np.arange(len(r.snippet) - length + 1)
            keys = Hashes(np.frombuffer(r.snippet, np.uint8))(at, at + length)
            yield pd.DataFrame({"anchor": r.anchor, "whole": r.whole, "copied": r.copied, "a": at, "window": keys.view(np.int64)})


def _remove(texts: pd.Series, places: pd.Series, length: int, words: int) -> pd.DataFrame:
    removed, spans, kept = [], [], []
    for text, found in zip(texts, places):
        edges = np.zeros(len(text) + 1, np.int64)
        for p in found if found is not None else ():
            edges[p["first"]] += 1
            edges[p["last"] + length] -= 1
        gone = np.cumsum(edges[:-1]) > 0
        if words:
            for a, b in zip(*_spans(gone)):
                # No character is cut in two: its later bytes start with the bits 10.
                while a and text[a] >> 6 == 2:
                    a -= 1
                while b + 1 < len(text) and text[b + 1] >> 6 == 2:
                    b += 1
                gone[a:b + 1] = len(text[a:b + 1].split()) >= words
        removed.append(int(gone.sum()))
        spans.append(len(_spans(gone)[0]))
        kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if removed[-1] else text)
    return pd.DataFrame({"n_removed": removed, "n_spans": spans, "kept": kept})


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   words: int = 0, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the remaining
    bytes) for every row of ``docs``, without the bytes of any string of ``length`` bytes that
    also starts elsewhere in the corpus, in the same text or another.

    Strings are judged on the texts as they come and do not cross texts; null counts as empty.
    No occurrence of a repeated string stays. With ``words``, runs of fewer words stay, where parts
    of words count, and characters that a run cuts in two go with it. ``length`` is a multiple of 5. ``id_col`` must not
    repeat. The columns named in ``carry`` follow unchanged, which spares a join with ``docs``; others are
    ignored. An empty table gives an empty result.
    """
    if length <= 0 or length % BLOCKS:
        raise ValueError(f"length must be a positive multiple of {BLOCKS}, not {length}")
    row, text = F.col(id_col).cast("long").alias("row"), F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("text")
    texts = docs.select(row, text)
    kind, runs = ["anchor", "whole"], "anchor long, whole long, a long, b long"
    found = texts.where(f"length(text) >= {length}").mapInPandas(
        lambda frames: _find_snippets(frames, length), "row long, first long, last long, anchor long, whole long")
    # Stored, as Spark splits a frequent anchor in a join only if neither side is being aggregated.
    anchors = stored(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"))
    again = stored(found.join(anchors, "anchor", "left_semi"))
    kinds = stored(again.groupBy(*kind).agg((F.count("*") > 1).alias("copied"), F.min(F.struct("row", "first", "last")).alias("p")))
    large = stored(kinds.groupBy("anchor").agg(F.count("*").alias("n")).where(f"n > {BUCKET_SNIPPETS}")
                   .select("anchor", F.lit(True).alias("large")))
    by_row = (kinds.join(large, "anchor", "left").groupBy(F.col("p.row").alias("row")).agg(F.collect_list(F.struct(
        "p.first", "p.last", *kind, "copied", F.coalesce("large", F.lit(False)).alias("large"))).alias("places")))
    cut = stored(texts.join(by_row, "row").select("text", "places").mapInPandas(
        lambda frames: _cut_snippets(frames, length),
        "anchor long, whole long, copied boolean, large boolean, snippet binary"))
    buckets = cut.where("NOT large").count() // MERGED_SNIPPETS + 1
    compared = (cut.where("NOT large").withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(buckets)))
                .groupBy("bucket").applyInPandas(lambda frame: _compare(frame, length), runs))
    windows = cut.where("large").drop("large").mapInPandas(
        lambda frames: _windows(frames, length), "anchor long, whole long, copied boolean, a long, window long")
    repeated = windows.groupBy("window").agg((F.count("*") + F.count_if("copied")).alias("n")).where("n > 1")
    counted = windows.join(repeated, "window", "left_semi").select(*kind, "a", F.col("a").alias("b"))
    places = (again.join(stored(compared.union(counted)), kind).groupBy("row").agg(F.collect_list(F.struct(
        (F.col("first") + F.col("a")).alias("first"), (F.col("first") + F.col("b")).alias("last"))).alias("places")))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut_text(text: pd.Series, places: pd.Series) -> pd.DataFrame:
        return _remove(text, places, length, words)

    whole = docs.select(row, text, F.struct(*carry).alias("carried")) if carry else texts
    return (whole.join(places, "row", "left").withColumn("left", cut_text("text", "places"))
            .select(F.col("row").alias("doc_id"), F.length("text").cast("long").alias("n_bytes"), "left.*",
                    *(["carried.*"] if carry else [])))


def repeated_passages(spark, sf_dir: str) -> DataFrame:
    """What is left of every document without repeated passages, and whether it had any."""
    return remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        (F.col("n_removed") > 0).alias("has_repeats"))
