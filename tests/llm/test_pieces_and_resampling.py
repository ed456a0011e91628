"""Piece encoding against the library's encoder, and resampling against sorting everything. All texts
are made up for the tests."""

import math
import os
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from larder.llm.pieces import Pieces, encode_texts
from larder.llm.resampling import key_at, resample

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces():
    return Pieces(MODEL)


def test_pieces_match_the_library(pieces):
    rng = np.random.default_rng(0)
    signs = list("   eeetaonishr\n\tdéß日本▁🎉\x00.,019") + ["the", " of", "ing", "  "]
    for _ in range(3000):
        text = "".join(signs[i] for i in rng.integers(0, len(signs), rng.integers(0, 60)))
        ids = [*pieces.model.encode(text), pieces.end]
        assert pieces.encode(text).tolist() == ids and pieces.decode(np.array(ids)) == pieces.model.decode(ids)


def test_bytes_that_form_no_character(pieces):
    ids = pieces.model.encode("a")[:1] + [pieces.byte_ids[b] for b in (0xE6, 0x97, 0x41, 0xFF)]
    assert pieces.decode(np.array(ids)) == pieces.model.decode(ids)


def test_encoded_texts(spark):
    texts = [None, "", "Twice", "Twice", " " * 30_000, "x" * 100_000, "long text " * 20_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = {r["doc_id"]: r for r in encode_texts(docs, MODEL).collect()}
    library = SentencePieceProcessor(model_file=MODEL)
    for i, text in enumerate(texts):
        assert got[i]["ids"] == [*library.encode(text or ""), 2] and got[i]["decoded"] == (text or "")
    assert encode_texts(docs.limit(0), MODEL).count() == 0


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_matches_sorting(spark, longest):
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(f"W{w}" for w in rng.zipf(1.5, rng.integers(0, 60)) % 300)) for i in range(700)] + [(900, None), (901, ".,;")]
    rows += [(902, "é1-b " * 30)] * 3  # repeated rows
    target = [" ".join(f"w{w}" for w in rng.integers(0, 20, 30)) for _ in range(9)] + [None]

    def buckets(text):
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    source, wanted = (Counter(b for t in texts for b in buckets(t)[1]) for texts in ([t for _, t in rows], target))
    n, m = source.total() + 50, wanted.total() + 50
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * n / ((source[b] + 1) * m))) for b in range(50)]
    expected, long_enough = [], []
    for i, text in rows:
        count, own = buckets(text)
        draw = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        expected.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))))
        long_enough += [expected[-1]] * (count >= 20)
    drawn = sorted(long_enough, key=lambda r: (-r[3], r[0]))[:len(long_enough) * 30 // 100]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, `row` int").repartition(7)
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), 30, longest=longest, buckets=50, seed=7).collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(expected)
    assert [tuple(r)[:4] for r in sorted(got, key=lambda r: r["rank"] or 0) if r["rank"]] == drawn
    assert [r["rank"] for r in sorted(got, key=lambda r: r["rank"] or 0) if r["rank"]] == list(range(1, len(drawn) + 1))
    assert resample(docs.limit(0), docs.limit(0)).count() == 0


def test_key_at_every_place(spark):
    keys = [(i * 37 % 11, i % 5, i) for i in range(40)]
    table = spark.createDataFrame(keys, "below long, id long, `row` long").repartition(6, F.col("row"))
    assert [key_at(table, k) for k in (1, 2, 20, 39, 40)] == [sorted(keys)[k - 1] for k in (1, 2, 20, 39, 40)]
