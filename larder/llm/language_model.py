"""Score texts with a backoff language model stored as a weighted automaton.

The automaton's root has an arc for every word of the training texts, weighted by its smoothed
probability. Every word that others follow at least twice is also a state, with arcs for the words
seen after it at least twice, and a failure arc to the root. Reading a word takes the state's arc
for it, or else the failure arc and the root's arc; the weights on the way are the word's
probability. The state after a word is the word's own, or the root.

Counting and scoring work in shards, ranges of document ids. A shard first counts its own
words and pairs. The counts of all shards are added up, and each shard gets back only the arcs
that its texts can take, so no task needs the whole automaton. Pairs are by far the most rows, and
most occur once. Short hashes sort those out before the rest is counted. Both travel in packed
arrays, one for each shard and range of hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.hashing import Hashes, mix

SHARD_DOCUMENTS = 4096
# There is a range of pair hashes, added up in one task, for so many training words.
RANGE_TOKENS = 1 << 21
# Short hashes have so many bits more than the number of training words: one in 64 pairs clashes.
SPARE_BITS = 6
# Texts are compressed in blocks of about so many bytes.
BLOCK_BYTES = 1 << 22
TEXT_LEVEL = 5
DISCOUNT = 0.6
END = np.int64(1)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def text_tokens(text: str) -> np.ndarray:
    """Hashes of a text's words, A-Z in lower case, and of the end."""
    return _byte_tokens((text or "").encode("utf-8", "surrogatepass"))


def _byte_tokens(text: bytes) -> np.ndarray:
    data = _LOWER[np.frombuffer(text, np.uint8)]
    edge = np.flatnonzero(np.diff(np.r_[True, _SPACE[data], True]))
    return np.append(Hashes(data)(edge[::2], edge[1::2]).view(np.int64), END)


def pair(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(history.view(np.uint64)) + word.view(np.uint64)).view(np.int64)


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit integers, compressed with all lowest bytes first."""
    return zstandard.compress(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _pack_sorted(numbers: np.ndarray) -> bytes:
    """The same for sorted integers, as the steps between them."""
    return _pack(np.diff(numbers, prepend=np.int64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data))


def _pack_texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The texts of a shard compressed together, which takes less room than one by one."""
    for frame in frames:
        found = []
        for shard, part in frame.groupby("shard", dropna=False):
            ids = part["doc_id"].to_numpy()
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in part["text"]]
            sizes = np.array([len(t) for t in texts])
            block = np.cumsum(sizes) // BLOCK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                # A shard without a number holds the rows without an id.
                found.append((shard, None if pd.isna(shard) else _pack(ids[a:b]), _pack(part["training"].to_numpy()[a:b]),
                              _pack(sizes[a:b]), zstandard.compress(b"".join(texts[a:b]), TEXT_LEVEL)))
        yield pd.DataFrame(found, columns=["shard", "ids", "known", "sizes", "texts"])


def _unpack_texts(frame: pd.DataFrame) -> pd.DataFrame:
    """``shard``, ``doc_id``, ``training`` and ``text``, as bytes, of every packed text."""
    parts = [pd.DataFrame({"shard": np.zeros(0, np.int64), "doc_id": np.zeros(0, np.int64), "training": np.zeros(0, bool), "text": []})]
    for row in frame.itertuples():
        ends, texts = np.cumsum(_unpack(row.sizes)).tolist(), zstandard.decompress(row.texts)
        ids = np.full(len(ends), np.nan) if row.ids is None else _unpack(row.ids)
        parts.append(pd.DataFrame({"shard": row.shard, "doc_id": ids, "training": _unpack(row.known).astype(bool),
                                   "text": [texts[a:b] for a, b in zip([0, *ends], ends)]}))
    return pd.concat(parts[1:] or parts, ignore_index=True)


def _shards(frames: Iterator[pd.DataFrame], tokens_of=text_tokens) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number, words, and whether each word is in a training text, of the shards in each frame."""
    for frame in frames:
        for shard, part in frame.groupby("shard"):
            tokens = [tokens_of(t) for t in part["text"]]
            yield shard, np.concatenate(tokens), np.repeat(part["training"].to_numpy(bool), [len(t) for t in tokens])


def _word_counts(words: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different words and how often training texts hold them; 0 for what only other texts hold."""
    grams, number = np.unique(words, return_inverse=True)
    return grams, np.bincount(number, known, len(grams)).astype(np.int64)


def _count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for _, words, known in _shards(frames):
        grams, n = _word_counts(words[known], known[known])
        yield pd.DataFrame({"gram": grams, "n": n})


def _pack_words(ranges: int):
    """The words of a shard by range, packed: ``grams`` and ``n``."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard, words, known in _shards(frames):
            grams, n = _word_counts(words, known)
            yield pd.DataFrame([(place, shard, _pack_sorted(grams[a:b]), _pack(n[a:b])) for place, a, b in _cut(grams, ranges)],
                               columns=["range", "shard", "grams", "n"])
    return count


def _cut(values: np.ndarray, ranges: int, bits: int = 64) -> Iterator[tuple[int, int, int]]:
    """Number, start and end of each range of hashes of ``bits`` bits that sorted ``values`` fall in."""
    limits = np.array([(i << bits) // ranges - (1 << bits - 1) for i in range(1, ranges)], np.int64)
    cuts = [0, *np.searchsorted(values, limits).tolist(), len(values)]
    return ((place, a, b) for place, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is one of the sorted ``known`` ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _shorten_pairs(ranges: int, bits: int):
    """The first ``bits`` bits of the hashes of a shard's pairs, packed. A pair that training texts
    hold more than once is there twice; ``counted`` says whether they hold it at all."""
    def shorten(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard, words, known in _shards(frames):
            short = pair(np.r_[END, words[:-1]], words) >> np.int64(64 - bits)
            own = np.sort(short[known])
            own = own[np.r_[[True, True][:len(own)], own[2:] != own[:-2]].astype(bool)]
            for counted, some in (True, own), (False, np.unique(short[~known])):
                found = [(place, shard, counted, _pack_sorted(some[a:b])) for place, a, b in _cut(some, ranges, bits)]
                yield pd.DataFrame(found, columns=["range", "shard", "counted", "short"])
    return shorten


def _repeated(frame: pd.DataFrame) -> pd.DataFrame:
    """For each row, its short hashes that training texts hold more than once."""
    short = [_unpack_sorted(s) for s in frame["short"]]
    values, n = np.unique(np.concatenate([np.zeros(0, np.int64), *(s for s, c in zip(short, frame["counted"]) if c)]),
                          return_counts=True)
    values = values[n > 1]
    return pd.DataFrame({"shard": frame["shard"], "short": [_pack_sorted(np.unique(s[_among(s, values)])) for s in short]})


def _count_pairs(ranges: int, bits: int):
    """How often a shard's training texts hold each pair whose short hash is repeated, packed:
    ``grams``, ``n``, and the first word of each as its place ``state`` in ``states``."""
    def count(texts: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        short = np.unique(np.concatenate([np.zeros(0, np.int64), *map(_unpack_sorted, repeated["short"])]))
        found = []
        for shard, words, known in _shards([_unpack_texts(texts)], _byte_tokens):
            history = np.r_[END, words[:-1]]
            grams = pair(history, words)
            kept = _among(grams >> np.int64(64 - bits), short)
            grams, at, number = np.unique(grams[kept], return_index=True, return_inverse=True)
            n, history = np.bincount(number, known[kept], len(grams)), history[kept][at]
            for place, a, b in _cut(grams, ranges):
                states, state = np.unique(history[a:b], return_inverse=True)
                found.append((place, shard, _pack_sorted(grams[a:b]), _pack(n[a:b]), _pack_sorted(states), _pack(state)))
        return pd.DataFrame(found, columns=["range", "shard", "grams", "n", "states", "state"])
    return count


def _totals(frame: pd.DataFrame) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Pairs of each row, and for the pairs of all rows the count in the row and in all of them."""
    grams = [_unpack_sorted(g) for g in frame["grams"]]
    n = np.concatenate([_unpack(x) for x in frame["n"]])
    number = np.unique(np.concatenate(grams), return_inverse=True)[1]
    return grams, n, np.bincount(number, n).astype(np.int64)[number]


def _pair_arcs(frame: pd.DataFrame) -> pd.DataFrame:
    """For each row, its pairs that are arcs."""
    grams, _, total = _totals(frame)
    totals = np.split(total, np.cumsum([len(g) for g in grams])[:-1])
    return pd.DataFrame({"shard": frame["shard"], "grams": [_pack_sorted(g[t > 1]) for g, t in zip(grams, totals)],
                         "totals": [_pack(t[t > 1]) for t in totals]})


def _masses(ranges: int):
    """What the discounted counts of each state's arcs add up to, with the range of the state."""
    def add(frame: pd.DataFrame) -> pd.DataFrame:
        _, n, total = _totals(frame)
        history = np.concatenate([_unpack_sorted(s)[_unpack(i)] for s, i in zip(frame["states"], frame["state"])])
        own = (total > 1) & (n > 0)
        states, state = np.unique(history[own], return_inverse=True)
        place = np.repeat(*np.array([(p, b - a) for p, a, b in _cut(states, ranges)], np.int64).reshape(-1, 2).T)
        return pd.DataFrame({"range": place, "state": states,
                             "mass": np.bincount(state, n[own] * (1 - DISCOUNT / total[own]), len(states))})
    return add


def _word_arcs(frame: pd.DataFrame, masses: pd.DataFrame) -> pd.DataFrame:
    """For each row, the occurrences and mass of its words, but for those that are no states and
    that no other row holds: their shard knows all about them."""
    if frame.empty:
        return pd.DataFrame(columns=["shard", "grams", "totals", "masses"])
    grams, n, total = _totals(frame)
    masses = masses.sort_values("state")
    states, mass = masses["state"].to_numpy(), np.append(masses["mass"].to_numpy(), 0.0)
    found, start = [], 0
    for shard, own in zip(frame["shard"], grams):
        part = slice(start, start := start + len(own))
        own_mass = mass[np.where(_among(own, states), np.searchsorted(states, own), -1)]
        kept = (total[part] != n[part]) | (own_mass > 0)
        found.append((shard, _pack_sorted(own[kept]), _pack(total[part][kept]), _pack(own_mass[kept].view(np.int64))))
    return pd.DataFrame(found, columns=["shard", "grams", "totals", "masses"])


class Automaton:
    """The arcs that a shard's texts can take, from rows of ``gram``, ``history`` (over 0 for a pair),
    ``total`` (occurrences) and ``mass`` (of a state: what its own arcs hold)."""

    def __init__(self, arcs: pd.DataFrame, tokens: int, types: int, discount: float = DISCOUNT):
        arcs = arcs.drop_duplicates("gram").sort_values("gram")
        root = arcs[arcs["history"] <= 0]
        self.words, self.counts = root["gram"].to_numpy(), root["total"].to_numpy()
        self.tokens, self.types = tokens, types
        unknown = discount * types / tokens if tokens else 1.0
        self.root = np.where(self.counts > 0, (self.counts - discount) / max(tokens, 1), unknown)
        # A state's failure weight is what its own arcs leave; 1 where there are none.
        self.failure = 1 - root["mass"].fillna(0).to_numpy() / np.maximum(self.counts, 1)
        pairs = arcs[arcs["history"] > 0]
        self.pairs, self.arcs = pairs["gram"].to_numpy(), pairs["total"].to_numpy() - discount

    def read(self, tokens: np.ndarray) -> tuple[int, float, float]:
        """Known tokens, log10 probability by add-one counts, and by the automaton. A text starts in
        the state that follows an end."""
        at = np.searchsorted(self.words, tokens)
        state = np.r_[np.searchsorted(self.words, END), at[:-1]]
        weight = self.failure[state] * self.root[at]
        if len(self.pairs):
            taken = pair(self.words[state], tokens)
            arc = np.minimum(np.searchsorted(self.pairs, taken), len(self.pairs) - 1)
            weight = weight + np.where(self.pairs[arc] == taken, self.arcs[arc] / np.maximum(self.counts[state], 1), 0)
        count = self.counts[at]
        base = np.log10((count + 1) / (self.tokens + self.types + 1)).sum()
        return int((count > 0).sum()), float(base), float(np.log10(weight).sum())


def score_texts(docs: DataFrame, training, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by add-one counts of single words) and ``score`` (by the
    automaton) for every row of ``docs``.

    The model learns from the rows where the column expression ``training`` holds; ``held_out``
    says that it doesn't. A text is its words and an end; null and empty texts are only an end.
    All words that training has not seen count as one. Repeated rows are learned from and scored
    each. Without training rows every token is unknown and has the probability 1. Other columns
    are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    rows = rows.withColumn("shard", F.floor(F.col("doc_id") / SHARD_DOCUMENTS))
    tokens, types = (rows.where("training").mapInPandas(_count_words, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
                     .agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first())

    # Most pairs occur once and are no arcs. Short hashes tell which may occur again; a clash of two
    # only lets a pair be counted that turns out to occur once.
    ranges, bits = tokens // RANGE_TOKENS + 1, min(tokens.bit_length() + SPARE_BITS, 64)
    repeated = (rows.mapInPandas(_shorten_pairs(ranges, bits), "range int, shard long, counted boolean, short binary")
                .groupBy("range").applyInPandas(_repeated, "shard long, short binary"))
    # Both uses of the texts by shard take the same columns, so that they share one shuffle. So do
    # both uses of the counted pairs.
    shards = (rows.select("doc_id", "training", "shard", "text")
              .mapInPandas(_pack_texts, "shard long, ids binary, known binary, sizes binary, texts binary").groupBy("shard"))
    pairs = shards.cogroup(repeated.groupBy("shard")).applyInPandas(
        _count_pairs(ranges, bits), "range int, shard long, grams binary, n binary, states binary, state binary").groupBy("range")
    masses = (pairs.applyInPandas(_masses(ranges), "range int, state long, mass double")
              .groupBy("range", "state").agg(F.sum("mass").alias("mass")))
    words = rows.mapInPandas(_pack_words(ranges), "range int, shard long, grams binary, n binary")
    arcs = (words.groupBy("range").cogroup(masses.groupBy("range"))
            .applyInPandas(_word_arcs, "shard long, grams binary, totals binary, masses binary")
            .unionByName(pairs.applyInPandas(_pair_arcs, "shard long, grams binary, totals binary"), allowMissingColumns=True))

    def score(texts: pd.DataFrame, arcs: pd.DataFrame) -> pd.DataFrame:
        texts = _unpack_texts(texts)
        known = texts["training"].to_numpy(bool)
        read = [_byte_tokens(t) for t in texts["text"]]
        words = np.concatenate([np.zeros(0, np.int64), *read])
        grams, total = _word_counts(words, np.repeat(known, [len(t) for t in read]))
        mass = np.zeros(len(grams))
        after = []
        for row in arcs.itertuples():
            gram, totals = _unpack_sorted(row.grams), _unpack(row.totals)
            if row.masses is None:
                after.append(pd.DataFrame({"gram": gram, "total": totals, "history": 1}))
            else:
                at = np.searchsorted(grams, gram)
                total[at], mass[at] = totals, _unpack(row.masses).view(np.float64)
        own = pd.DataFrame({"gram": grams, "total": total, "mass": mass, "history": 0})
        automaton = Automaton(pd.concat([own, *after]), tokens, types)
        found = [(len(t), *automaton.read(t)) for t in read]
        scores = pd.DataFrame(found, columns=["n_tokens", "n_known", "base_score", "score"])
        return pd.DataFrame({"doc_id": texts["doc_id"].to_numpy(), "held_out": ~known,
                             "train_tokens": tokens}).join(scores)

    scored = shards.cogroup(arcs.groupBy("shard")).applyInPandas(
        score, "doc_id long, held_out boolean, train_tokens long, n_tokens long, n_known long, "
               "base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def held_out_scores(spark, sf_dir: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), part != 2)
