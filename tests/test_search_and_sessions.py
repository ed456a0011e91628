"""Product search and contributor sessions against plain loops. All rows are made up for the tests."""

import math
import random
import re
import unicodedata
from collections import defaultdict

import pytest

from larder.operators.search import build_index, search
from larder.sources.tables import Warehouse


def plain_words(text) -> list[str]:
    text = unicodedata.normalize("NFD", (text or "").lower())
    return re.findall(r"[^\W_]+", "".join(c for c in text if not unicodedata.category(c).startswith("M")))


def best(rows, text, k) -> list[tuple]:
    docs = {i: plain_words(f"{name or ''} {ingredients or ''}") for i, name, ingredients in rows}
    docs = {i: w for i, w in docs.items() if w}
    mean = sum(map(len, docs.values())) / len(docs)
    scores = defaultdict(float)
    for word in set(plain_words(text)):
        n = sum(word in w for w in docs.values())
        for i, w in docs.items():
            if word in w:
                f = w.count(word)
                scores[i] += math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(w) / mean))
    ranked = sorted((-round(s, 6), i) for i, s in scores.items())[:k]
    return [(text, rank + 1, i, -s) for rank, (s, i) in enumerate(ranked)]


def test_search_matches_scoring_every_product(spark, scratch):
    rng = random.Random(0)
    vocabulary = ["Crème", "CREME", "fraîche", "bio", "pain", "l'eau", "sucre_roux", "N°5", "sel", "sel"]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 4))), " ".join(rng.choices(vocabulary, k=rng.randint(0, 30))))
            for i in range(300)] + [(300, None, None), (301, "???", "-"), (302, None, "crème"), (303, "é" * 50_000, None)]
    index = Warehouse(spark, f"{scratch}/index")
    build_index(spark.createDataFrame(rows, "id long, product_name string, ingredients_text string"), index)
    asked = ["crème fraîche", "pain pain BIO", "nothing here", "", "roux 5"]
    got = sorted((r["search"], r["rank"], r["id"], r["score"]) for r in search(index, [*asked, asked[0]], 7).collect())
    assert got == sorted(row for text in asked for row in best(rows, text, 7))
    names = {r["id"]: r["product_name"] for r in search(index, ["bio"], 5).collect()}
    assert names == {i: rows[i][1] for i in names}


def test_search_over_an_empty_feed(spark, scratch):
    index = Warehouse(spark, f"{scratch}/index")
    build_index(spark.createDataFrame([], "id long, product_name string, ingredients_text string"), index)
    assert search(index, ["bio"]).count() == 0
