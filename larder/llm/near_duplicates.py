"""Near-duplicate documents by weighted minimum hashing of five-word runs.

A text is a bag of five-word runs, each as often as it occurs. Every run drives Poisson
processes in time, one for each range of weights (0 to 1, 1 to 2, 2 to 4, ...), whose points
carry a register and a weight within the range. A bag sees the points up to the weights it
holds, and a register keeps the earliest it sees. Two bags agree in a register with a
probability equal to their weighted Jaccard similarity. Points are drawn only until they come
too late to change any register.

Registers are joined into bands. Texts that agree in a band are candidates, and the overlap of
their bags decides. To avoid all pairs of a large group, a band first compares its members with
one leader, the text that shares most bands with others, which connects most of a group. What
remains are mostly bands of texts that are alike but not similar enough. These are cut into blocks,
and every two blocks of a band are compared as a whole: the common runs of all their texts are
counted at once, so that no pairs are stored or sent. Groups are the connected components of all
links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import stored, with_shingles
from larder.operators.components import connected_components

BANDS, ROWS = 24, 5
SIMILARITY = 0.8
# So many bits of each register are kept to compare texts without their bags.
SKETCH_BITS = 4
# So many times a band compares its members with leaders before it is cut into blocks.
ROUNDS = 1
_PAIR = ("l.text_id AS text_a", "m.text_id AS text_b", "l.group AS group_a", "m.group AS group_b")
# Each of these rounds has this many times the leaders of the one before.
MORE_LEADERS = 4
# A block holds about so many runs, where each text counts as some more, which bounds their number.
BLOCK_RUNS, TEXT_RUNS = 1 << 20, 512
# Runs that so many texts of two blocks hold are counted by products of matrices.
FREQUENT = 64


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signatures(bags: list[np.ndarray], registers: int = BANDS * ROWS) -> np.ndarray:
    """For each bag (sorted hashes, repeats kept) the point in each register, as an integer."""
    times = np.full((len(bags), registers), np.inf)
    points = np.zeros((len(bags), registers), np.uint64)
    sizes = np.array([len(b) for b in bags])
    runs = np.concatenate([*bags, np.zeros(0, np.int64)]).astype(np.int64)
    owner = np.repeat(np.arange(len(bags)), sizes)
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    start = np.flatnonzero(new)
    weight = np.diff(np.append(start, len(runs)))
    runs, owner = runs[start].view(np.uint64), owner[start]
    # One process for each weight range that a run reaches; a range starts at 0, 1, 2, 4, ...
    ranges = np.ceil(np.log2(weight)).astype(int) + 1 if len(weight) else weight
    level = np.arange(ranges.sum()) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    runs, owner, weight = (np.repeat(a, ranges) for a in (runs, owner, weight))
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    width = np.where(level == 0, 1.0, low)
    state = _mix(runs + _mix(level.astype(np.uint64) + np.uint64(1)))
    covered, time = (weight - low) / width, np.zeros(len(runs))
    step = np.uint64(0x9E3779B97F4A7C15)
    while len(state):
        state = state + step
        draw = _mix(state)
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / width
        draw = _mix(draw)
        seen = (draw >> np.uint64(32)).astype(float) / 2.0**32 < covered
        register = ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(registers) >> np.uint64(32)).astype(np.int64)
        cell = (owner * registers + register)[seen]
        at, value = time[seen], draw[seen]
        order = np.argsort(-at, kind="stable")  # of several in a register the earliest is written last
        order = order[at[order] < times.ravel()[cell[order]]]
        times.ravel()[cell[order]], points.ravel()[cell[order]] = at[order], value[order]
        going = time < times.max(axis=1)[owner]
        state, owner, width, covered, time = (a[going] for a in (state, owner, width, covered, time))
    return points


def _bands(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for at in range(0, len(frame), 2000):
            part = frame.iloc[at:at + 2000]
            points = signatures(list(part["bag"])).reshape(len(part), BANDS, ROWS)
            keys = np.arange(BANDS, dtype=np.uint64)[None, :]
            for row in range(ROWS):
                keys = _mix(keys + points[:, :, row])
            bits = (points.reshape(len(part), 1, -1) >> np.arange(SKETCH_BITS, dtype=np.uint64)[:, None]) & np.uint64(1)
            bits = np.pad(bits.astype(bool), ((0, 0), (0, 0), (0, -bits.shape[2] % 64)))
            sketch = np.packbits(bits.reshape(len(part), -1), axis=1).view(np.int64)
            yield part.drop(columns="bag").assign(
                bands=list(keys.view(np.int64)), size=part["bag"].map(len), sketch=list(sketch))


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted bags."""
    values, counts = np.unique(a, return_counts=True)
    others, other_counts = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    common = np.minimum(counts[i], other_counts[j]).sum()
    return common / max(len(a) + len(b) - common, 1)


def _linked(similarity: float):
    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keep = [overlap(a, b) >= similarity for a, b in zip(frame.pop("bag_a"), frame.pop("bag_b"))]
            yield frame[keep]
    return check


def _verified(pairs: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` between the groups ``group_a`` and ``group_b`` of the texts ``text_a`` and
    ``text_b`` of each pair whose bags are similar enough."""
    return stored(pairs.join(bags.selectExpr("text_id AS text_b", "bag AS bag_b"), "text_b")
                  .join(bags.selectExpr("text_id AS text_a", "bag AS bag_a"), "text_a")
                  .where(f"least(size(bag_a), size(bag_b)) >= {similarity} * greatest(size(bag_a), size(bag_b))")
                  .selectExpr("group_a AS a", "group_b AS b", "bag_a", "bag_b").mapInPandas(_linked(similarity), "a long, b long"))


def _promising(similarity: float) -> str:
    """SQL condition that texts ``m`` and ``l`` can be similar enough, by their sizes and by the bits
    kept of their registers. The limit on differing registers lies four standard deviations above
    what texts just similar enough have."""
    registers = BANDS * ROWS
    words = -(-registers // 64)
    differ = " + ".join("bit_count(" + " | ".join(
        f"(m.sketch[{i}] ^ l.sketch[{i}])" for i in range(word, words * SKETCH_BITS, words)) + ")" for word in range(words))
    share = 1 - similarity
    limit = registers * share + 4 * (registers * share * similarity) ** 0.5
    return f"least(m.size, l.size) >= {similarity} * greatest(m.size, l.size) AND {differ} <= {limit}"


def common_runs(bags: list[np.ndarray]) -> np.ndarray:
    """How many runs two bags have in common, in row ``i`` and column ``j`` for bags ``i < j``."""
    owner = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    # The second, third, ... of equal runs in a bag count as others.
    nth = np.concatenate([np.arange(len(b)) - np.searchsorted(b, b) for b in bags]).astype(np.uint64)
    runs = _mix(np.concatenate(bags).view(np.uint64) + _mix(nth))
    _, run, holders = np.unique(runs, return_inverse=True, return_counts=True)
    common = np.zeros((len(bags), len(bags)), np.float32)

    column = np.cumsum(holders >= FREQUENT) - 1
    own = holders[run] >= FREQUENT
    rows, columns = owner[own], column[run[own]]
    for at in range(0, column[-1] + 1 if len(column) else 0, 1024):
        here = (columns >= at) & (columns < at + 1024)
        holds = np.zeros((len(bags), 1024), np.float32)
        holds[rows[here], columns[here] - at] = 1
        common += holds @ holds.T

    order = np.argsort(run[~own], kind="stable")
    run, owner = run[~own][order], owner[~own][order]
    for step in range(1, FREQUENT):
        same = run[step:] == run[:-step]
        if not same.any():
            break
        np.add.at(common, (owner[:-step][same], owner[step:][same]), 1)
    return common


def _links_in_blocks(similarity: float):
    """Links between the groups of the texts in two blocks, at most one for each text."""
    def find(frame: pd.DataFrame) -> pd.DataFrame:
        size = frame["bag"].map(len).to_numpy()
        common = common_runs(list(frame["bag"]))
        near = np.triu(common >= similarity * (size[:, None] + size - common), 1)
        near |= near.T
        group = frame["group"].to_numpy()
        root, before = group.copy(), None
        while before is None or (root != before).any():
            before = root.copy()
            for i in np.flatnonzero(near.any(axis=1)):
                root[i] = min(root[i], root[near[i]].min())
        return pd.DataFrame({"a": group, "b": root})[group != root].drop_duplicates()
    return find


def _linked_in_blocks(waiting: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Links between the groups of all texts that share a ``band`` and are similar enough."""
    blocks = stored(waiting.groupBy("band").agg(F.ceil(F.sum(F.col("size") + TEXT_RUNS) / BLOCK_RUNS).alias("blocks")))
    own = F.pmod(F.xxhash64("text_id"), F.col("blocks"))
    return stored(waiting.join(blocks, "band")
                  .select("band", "text_id", "group", own.alias("own"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other"))
                  .select("band", "text_id", "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
                  .join(bags, "text_id").groupBy("band", "low", "high")
                  .applyInPandas(_links_in_blocks(similarity), "a long, b long"))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``class_id`` (the smallest id in its class) and ``text_id`` (the smallest id with
    the same words) for every row of ``docs``.

    Texts belong to one class if a chain of texts connects them, each similar to the next.
    Similarity is the weighted Jaccard similarity of their five-word runs. Texts with fewer
    words are one run; null and texts without words count as equal. Repeated rows get the same
    class. Other columns are ignored. An empty table gives an empty result.
    """
    rows = with_shingles(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")),
                         "text", "bag").select("doc_id", "bag", F.xxhash64("bag").alias("k1"),
                                               F.xxhash64(F.lit(1), F.size("bag"), "bag").alias("k2"))
    hashed = stored(rows.mapInPandas(
        _bands, "doc_id long, k1 long, k2 long, bands array<long>, size long, sketch array<long>"))
    # Tables that are joined with frequent keys are stored: Spark splits such a key only if neither
    # side is being aggregated.
    texts = stored(hashed.groupBy("k1", "k2").agg(F.min("doc_id").alias("text_id")))
    members = stored(hashed.join(texts.withColumnRenamed("text_id", "doc_id"), ["doc_id", "k1", "k2"], "left_semi")
                     .dropDuplicates(["doc_id"])
                     .select(F.col("doc_id").alias("text_id"), "size", "sketch", F.explode("bands").alias("band")))
    sizes = stored(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"))
    shared = stored(members.join(sizes, "band"))
    # A text that shares its bands with many others is the most typical of its group.
    typical = shared.groupBy("text_id").agg(F.sum("n").alias("shares"))
    texts_docs = docs.select(F.col(id_col).cast("long").alias("text_id"), F.col(text_col).alias("text"))
    bags = stored(with_shingles(texts_docs.join(typical.select("text_id"), "text_id", "left_semi")
                                .dropDuplicates(["text_id"]), "text", "bag").select("text_id", "bag"))
    # Texts that have not led their band, with the group they belong to so far.
    waiting = stored(shared.drop("n").join(typical, "text_id").withColumn("group", F.col("text_id")))
    # The group of every text that does not name its own.
    groups = docs.sparkSession.createDataFrame([], "node long, group long")
    for turn in range(ROUNDS + 1):
        apart = stored(waiting.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                       .where("low != high").select("band"))
        if apart.isEmpty():
            break
        waiting = stored(waiting.join(apart, "band"))
        if turn == ROUNDS:
            links = _linked_in_blocks(waiting, bags, similarity)
        else:
            leaders = stored(waiting.groupBy("band", F.pmod(F.xxhash64("text_id"), F.lit(MORE_LEADERS**turn)).alias("place"))
                             .agg(F.max(F.struct("shares", "text_id", "group", "size", "sketch")).alias("leader"))
                             .select("band", "leader.*"))
            pairs = waiting.alias("m").join(leaders.alias("l"), F.expr(
                f"m.band = l.band AND m.group != l.group AND {_promising(similarity)}")).selectExpr(*_PAIR).distinct()
            links = _verified(pairs, bags, similarity)
        # Only the new links are followed, as links between the groups found before.
        merged = connected_components(links).selectExpr("node AS group", "root")
        groups = stored(groups.join(merged, "group", "left").select("node", F.coalesce("root", "group").alias("group"))
                        .union(merged))
        if turn < ROUNDS:
            waiting = stored(waiting.join(leaders.select("band", "text_id"), ["band", "text_id"], "left_anti")
                             .join(merged, "group", "left").withColumn("group", F.coalesce("root", "group")).drop("root"))
    classes = stored(texts.join(groups, texts["text_id"] == groups["node"], "left").select(
        "k1", "k2", "text_id", F.coalesce("group", "text_id").alias("class_id")))
    return hashed.select("doc_id", "k1", "k2").join(classes, ["k1", "k2"]).select("doc_id", "class_id", "text_id")


def document_classes(spark, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
