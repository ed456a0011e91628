"""Operators on texts against brute force, on small rows with nulls, empty texts and repeats.
All texts are made up for the tests."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from larder.llm import language_model, near_duplicates, repeats, toxicity
from larder.llm.fingerprint import fingerprints, likeness
from larder.llm.hashing import Hashes
from larder.llm.language_model import DISCOUNT, Automaton, pair, score_texts
from larder.llm.near_duplicates import near_duplicate_classes, overlap, signatures
from larder.llm.packing import best_fit, pack_documents
from larder.llm.repeats import remove_repeats, repeated_starts
from larder.llm.toxicity import score_toxicity, train_chain

# The columns 'group' and 'bag' clash with names that operators use inside.
SCHEMA = "doc_id long, text string, `group` string, bag string"


def words(seed: int, n: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(chr(97 + c) for c in rng.integers(0, 26, 5)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base, other = words(1, 300), words(2, 300)
    texts = [" ".join(base), " ".join(base), " ".join([*base[:290], "changed", *base[291:]]), " ".join(other),
             " ".join(other[:100] + words(3, 200)), None, "", "one", "é" * 900, "long " * 50_000]
    return spark.createDataFrame([(i, t, "g", "b") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture()
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_starts_match_counting():
    rng = np.random.default_rng(0)
    for k in range(30):
        texts = [bytes(rng.integers(97, 99 + k % 3, rng.integers(0, 60)).astype(np.uint8)) for _ in range(9)] + [b"a" * 50]
        seen = Counter(t[i:i + 12] for t in texts for i in range(len(t) - 11))
        for text, got in zip(texts, repeated_starts(texts, 12, 4, 3)):
            assert got.tolist() == [i + 12 <= len(text) and seen[text[i:i + 12]] > 1 for i in range(len(text))]


def test_remove_repeats_matches_counting(docs, nothing):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    seen = Counter(t[i:i + 400] for t in texts.values() for i in range(len(t) - 399))
    got = {r["doc_id"]: r for r in remove_repeats(docs).collect()}
    assert set(got) == set(texts)
    for i, text in texts.items():
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 399):
            if seen[text[at:at + 400]] > 1:
                gone[at:at + 400] = True
        assert bytes(got[i]["kept"]) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert got[i]["n_removed"] == gone.sum() and got[i]["n_bytes"] == len(text)
    assert remove_repeats(nothing).count() == 0


def test_near_duplicates(docs, nothing):
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8, 9: 9}
    assert near_duplicate_classes(nothing).count() == 0


@pytest.mark.parametrize("block_runs", [near_duplicates.BLOCK_RUNS, 60_000])  # one block, or several
def test_near_duplicates_in_a_large_family_match_all_pairs(spark, monkeypatch, block_runs):
    monkeypatch.setattr(near_duplicates, "BLOCK_RUNS", block_runs)
    monkeypatch.setattr(near_duplicates, "ROUNDS", 0)  # no leaders, so all links come from the blocks
    rng, base = np.random.default_rng(0), words(5, 300)
    texts = []
    for i in range(250):
        text = list(base)
        for at in rng.integers(0, 300, 5):
            text[at] = f"own{i}"
        texts.append(text)
    runs = [{tuple(t[k:k + 5]) for k in range(296)} for t in texts]
    common = [r for r in set(zip(*[base[k:] for k in range(5)]))]
    holds = np.array([[r in own for r in common] for own in runs], np.float32)
    both = holds @ holds.T
    group = np.arange(len(texts))
    for a, b in np.argwhere(np.triu(both / (2 * 296 - both) >= 0.8, 1)):
        group[group == max(group[a], group[b])] = min(group[a], group[b])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    assert [got[i] for i in range(len(texts))] == group.tolist()


def test_signatures_estimate_weighted_overlap():
    rng = np.random.default_rng(0)
    errors = []
    for _ in range(30):
        a = np.sort(np.repeat(rng.integers(0, 1 << 60, 200), rng.integers(1, 6, 200)))
        b = np.sort(np.append(a[rng.random(len(a)) < rng.random()], rng.integers(0, 1 << 60, 50)))
        one, two = signatures([a, b])
        errors.append((one == two).mean() - overlap(a, b))
    assert abs(np.mean(errors)) < 0.02 and np.abs(errors).max() < 0.2


def test_fingerprints_estimate_weighted_overlap(spark, docs, nothing):
    got = fingerprints(docs)
    text = {r["doc_id"]: r["fingerprint"] for r in got.collect()}
    assert text[0] == text[1] and text[0] != text[2] and text[5] == text[6] == "" and text[9]
    near = {(r["a"], r["b"]): r["near"] for r in got.alias("x").join(got.alias("y"), F.col("x.doc_id") < F.col("y.doc_id")).select(
        F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"),
        likeness(F.col("x.signature"), F.col("y.signature")).alias("near")).collect()}
    assert near[0, 1] == 1 and near[5, 6] == 1 and abs(near[0, 2] - 291 / 301) < 0.1
    assert abs(near[3, 4] - 96 / 496) < 0.12 and near[0, 3] < 0.05
    assert fingerprints(nothing).count() == 0


def test_packing_round_trip(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = {(r["doc_id"], r["piece"]): r for r in pack_documents(docs.union(docs.limit(0)), path).collect()}
    pieces = 0
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        starts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048)]
        for n, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            row = got[r["doc_id"], n]
            assert (row["start"], row["length"], row["ids_crc32"]) == (a, b - a, zlib.crc32(ids[a:b].tobytes()))
            pieces += 1
    assert pieces == len(got)
    at = Counter()
    for r in sorted(got.values(), key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == at[r["sequence_id"]]
        at[r["sequence_id"]] += r["length"]
    assert max(at.values()) <= 2048
    assert pack_documents(nothing, path).count() == 0


def test_best_fit_keeps_every_limit():
    lengths = np.random.default_rng(0).integers(1, 100, 500)
    capacity = np.array([100.0, 3, 6000])
    bins, offsets = best_fit(lengths, capacity, np.ones(3))
    for b in set(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 3 and (own**2).sum() <= max(6000, own[0] ** 2)


def test_language_model_probabilities(spark, docs, nothing):
    got = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") != 3).collect()}
    assert len(got) == 10 and got[5]["n_tokens"] == 1 and got[7]["n_tokens"] == 2
    assert got[3]["held_out"] and got[3]["n_known"] == 101 and all(r["score"] <= 0 for r in got.values())
    # Unknown words and frequent pairs are where the model is better than add-one counts.
    assert got[3]["score"] > got[3]["base_score"] and got[9]["score"] > got[9]["base_score"]
    assert score_texts(nothing, F.lit(True)).count() == 0


def test_base_scores_match_plain_counting(spark):
    texts = {n: " ".join(f"w{(n * k) % (7 + n)}" for k in range(n * 3)) + (" Only" if n == 4 else "") for n in range(9)}
    texts |= {5000: "w1 W1 w2 only", 9000: None}  # other shards
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    words = {n: [*(t or "").lower().split(), "<end>"] for n, t in texts.items()}
    counts = Counter(w for n, found in words.items() if n % 3 for w in found)
    tokens = sum(counts.values())
    for row in score_texts(docs, F.col("doc_id") % 3 != 0).collect():
        own = words[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in counts for w in own), tokens)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (tokens + len(counts) + 1)) for w in own))


def test_rare_words_are_states_however_large_the_corpus(spark):
    texts = ["rare pair", "rare pair", "rare pair", "pair rare", "common " * 50_000]
    docs = spark.createDataFrame([(i * 3000, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in score_texts(docs, F.col("doc_id") != 3000).collect()}
    # 'rare' follows an end twice of four times, 'pair' follows 'rare' twice of three times, and an
    # end follows 'pair' twice of three times. What the arcs leave goes to all words by their counts.
    expected = [arc / n + (1 - arc / n) * (count - DISCOUNT) / 50_010
                for arc, n, count in ((2 - DISCOUNT, 4, 3), (2 - DISCOUNT, 3, 3), (2 - DISCOUNT, 3, 4))]
    assert abs(got[0] - np.log10(expected).sum()) < 1e-9 and got[0] == got[3000]


def test_probabilities_after_each_state_add_up_to_one():
    # Words 1, 2 and 3 with state number 1 for word 1, which has arcs for 2 and 3.
    first, second = pair(np.array([1]), np.array([2]))[0], pair(np.array([1]), np.array([3]))[0]
    arcs = pd.DataFrame({"gram": [1, 2, 3, 9, first, second], "history": [-1, 0, 0, 0, 1, 1], "total": [10, 6, 4, 0, 5, 3],
                         "mass": [8 - 2 * DISCOUNT, *[None] * 5]})
    automaton = Automaton(arcs, 20, 3)
    for history in (1, 2):
        chances = [10 ** (automaton.read(np.array([history, w]))[2] - automaton.read(np.array([history]))[2]) for w in (1, 2, 3, 9)]
        assert abs(sum(chances) - 1) < 1e-9


def test_toxicity_on_held_out_texts(spark, nothing):
    rng = np.random.default_rng(0)
    bad = ["awfulword", "meanword"]
    rows = [(i, " ".join([*words(i, 30), *([bad[i % 2]] if i % 5 == 0 else [])]), int(rng.integers(0, 2)), int(i % 5 == 0))
            for i in range(400)]
    docs = spark.createDataFrame([(r[0], r[1]) for r in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows[:200]], "doc_id long, quality int, toxic int")
    got = {r["doc_id"]: r["is_toxic"] for r in score_toxicity(docs, labels).collect()}
    assert all(got[i] == (i % 5 == 0) for i in range(400)) and not got[1000] and not got[1001]
    assert not any(r["is_toxic"] for r in score_toxicity(docs, labels.limit(0)).collect())
    assert score_toxicity(nothing, labels.limit(0)).count() == 0


def test_labelled_texts_never_reach_the_driver(spark, monkeypatch):
    # Texts made up for the test. Tasks import the module anew, so only the driver lacks the sample.
    docs = spark.createDataFrame([(i, "rude words" if i % 3 == 0 else "kind words") for i in range(90)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "1 AS quality", "CAST(doc_id % 3 = 0 AS int) AS toxic")
    monkeypatch.setattr(toxicity, "_Sample", None)
    quality, toxic = train_chain(docs, labels)
    assert not quality.words and len(toxic.words) == 2 and len(toxic.earlier) == 1


def test_short_texts_are_hashed_together(monkeypatch):
    made = []
    monkeypatch.setattr(repeats, "Hashes", lambda text: made.append(len(text)) or Hashes(text))
    texts = [f"{i:03d} {'shared passage ' * 3}{i:03d}".encode() for i in range(100)] + [b"", b"short"]
    found = repeated_starts(texts, 40, 8)
    assert made == [sum(map(len, texts)) + len(texts)]
    windows = Counter(t[i:i + 40] for t in texts for i in range(len(t) - 39))
    assert [f.tolist() for f in found] == [[len(t) - i >= 40 and windows[t[i:i + 40]] > 1 for i in range(len(t))] for t in texts]


def test_copies_count_without_a_second_text():
    texts = [b"one passage that has copies", b"a passage that has none", b"short"]
    assert [f.sum() for f in repeated_starts(texts, 20, 4)] == [0, 0, 0]
    assert [f.sum() for f in repeated_starts(texts, 20, 4, copies=np.array([2, 1, 2]))] == [len(texts[0]) - 19, 0, 0]


def test_texts_of_a_shard_are_packed_together():
    texts = [f"Text {i} says much the same as the others do, é included." for i in range(200)] + [None, ""]
    frame = pd.DataFrame({"doc_id": [*range(201), None], "training": [i % 3 > 0 for i in range(202)],
                          "shard": [*[0] * 100, *[1] * 101, None], "text": texts})
    packed = pd.concat(language_model._pack_texts(iter([frame])))
    assert len(packed) == 3
    alone = pd.concat(language_model._pack_texts(frame[i:i + 1] for i in range(202)))
    assert packed["texts"].map(len).sum() < 0.5 * alone["texts"].map(len).sum()
    got = language_model._unpack_texts(packed)
    assert got["text"].tolist() == [(t or "").encode() for t in texts]
    assert got["training"].tolist() == frame["training"].tolist() and got["doc_id"].equals(frame["doc_id"])
