"""Brand spellings, predicted categories and grade alerts against brute force. All rows are made up for the tests."""

import random
import unicodedata

import pytest

from larder.operators.categories import predict_categories
from larder.operators.spellings import spelling_variants
from larder.plans import jobs


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_spelling_variants_match_all_pairs(spark, max_distance):
    rng = random.Random(5)
    counts = {"ACME": 1, "acme": 50, "ét": 2, "ét": 20, "x": 1, "X": 10, "abcdef": 30, "abcde": 3}
    for base in ("golden harvest mills", "sunny farm", "northern dairy co"):
        counts[base] = rng.randint(40, 60)
        for _ in range(60):
            text = list(base)
            for _ in range(rng.randint(1, 4)):
                at = rng.randrange(len(text))
                text[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "N", "ü"])
            counts.setdefault("".join(text), rng.choice([1, 2, 5, 45]))
    form = {s: unicodedata.normalize("NFC", unicodedata.normalize("NFC", s).lower()) for s in counts}
    expected = {}
    for s, n in counts.items():
        near = [(d, -m, o) for o, m in counts.items() if o != s and m >= 10 * n
                for d in [_distance(form[s], form[o])] if d <= max_distance and 6 * d <= max(len(form[s]), len(form[o]))]
        if near:
            d, m, o = min(near)
            expected[s] = (n, o, -m, d)
    got = spelling_variants(spark.createDataFrame([*counts.items(), ("", 99)], "spelling string, products long"), max_distance)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == expected and len(expected) > 3


def test_categories_follow_names_then_sure_words(spark):
    schema = "id long, product_name string, ingredients_tags array<string>, main_category string"
    rows = [(i, f"Rye bread {i}", ["flour"], "breads") for i in range(40)] + [
        (100 + i, f"Oat drink {i}", ["oats", ""], "drinks") for i in range(30)] + [(200, "Bread pudding", None, "desserts")]
    todo = [(1000, "White bread", None, None), (1001, None, ["oats"], None), (1002, "Bread pudding", ["oats"], ""),
            (1003, None, None, None), (1004, "", [], None)]
    labelled, products = spark.createDataFrame(rows, schema), spark.createDataFrame(todo, schema)
    got = {r["id"]: r["predicted_category"] for r in predict_categories(labelled, products).collect()}
    assert got == {1000: "breads", 1001: "drinks", 1002: "desserts", 1003: "breads", 1004: "breads"}
    assert {r["predicted_category"] for r in predict_categories(labelled.limit(0), products).collect()} == {None}


def test_categories_beat_the_most_frequent_one(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    predicted = jobs.predict_missing_categories(spark, source)
    missing = spark.read.parquet(f"{source}/food_feed.parquet").where("main_category IS NULL").count()
    assert predicted.count() >= missing and predicted.where("predicted_category IS NULL").count() == 0
    accuracy = spark.read.parquet(jobs.Warehouse(spark, jobs.job_root(spark, source, "categories")).path("accuracy")).first()
    assert accuracy["products"] > 50 and accuracy["accuracy"] > accuracy["usual_share"]


def test_features_are_never_broadcast(spark, scratch):
    # Their size is estimated from a few columns of a wide, compressed file, so they look small to Spark.
    schema = "id long, product_name string, ingredients_tags array<string>, main_category string"
    spark.createDataFrame([(1, "Rye bread", ["flour"], "breads"), (2, "White bread", None, None)], schema).write.parquet(f"{scratch}/products")
    products = spark.read.parquet(f"{scratch}/products")
    predicted = predict_categories(products.where("main_category != ''"), products.where("main_category IS NULL"))
    assert "Broadcast" not in predicted._jdf.queryExecution().executedPlan().toString()
    assert [r["predicted_category"] for r in predicted.collect()] == ["breads"]


def _expected_alerts(feed, updates):
    versions = {}
    for rows, is_update in ((feed, False), (updates, True)):
        for code, t, grade in rows:
            grade = grade and grade.strip(" .")
            if code is not None and t.isdigit() and grade in tuple("abcde"):
                known = versions.setdefault(code, {}).get(int(t), ("a", False))
                versions[code][int(t)] = (max(known[0], grade), known[1] or is_update)
    found = set()
    for code, own in versions.items():
        times = sorted(own)
        found |= {(code, t, own[p][0], own[t][0]) for p, t in zip(times, times[1:]) if own[t][1] and own[t][0] > own[p][0]}
    return found
