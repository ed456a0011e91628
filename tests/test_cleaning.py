"""Cleaning rules on a five-row feed with every kind of edge case."""

from collections import Counter

from pyspark.sql import functions as F

from feeds import EDGE_ROWS, make_feed
from larder.functions.text import cast_measure, clean_items, trim_punctuation
from larder.operators.normalize import assign_product_ids, catalog, curated_tables, explode_tags
from larder.operators.profile import clean_value_counts, multi_valued_ids, raw_value_counts
from larder.sources.feed import clean_feed, read_feed


def _tables(spark):
    feed = clean_feed(make_feed(spark, EDGE_ROWS))
    numbered = assign_product_ids(feed)
    return numbered, curated_tables(catalog(numbered))


def test_ids_follow_code_order_with_null_last(spark):
    numbered, _ = _tables(spark)
    got = {r["code"]: r["id"] for r in numbered.select("id", "code").collect()}
    assert got == {"001": 1, "002": 2, "003": 3, "010": 4, None: 5}


def test_product_names_are_trimmed_and_quotes_neutralized(spark):
    _, t = _tables(spark)
    got = {r["id"]: r["product_name"] for r in t["product_infos"].collect()}
    assert got == {1: "Water (still", 2: "", 3: "_Choco_ bar", 4: None, 5: "Orphan"}


def test_brands_keep_owner_and_drop_products_without_brands(spark):
    _, t = _tables(spark)
    got = Counter(tuple(r) for r in t["brands_infos"].collect())
    assert got == Counter([(2, "acme", None), (2, "zed", None), (3, "acme", "Acme"),
                           (4, "zed", None), (5, "zed", None)])


def test_tags_deduplicate_raw_items_before_trimming(spark):
    _, t = _tables(spark)
    got = Counter(tuple(r) for r in t["categories"].collect())
    assert got == Counter([(1, "en:drinks"), (1, ""), (1, "en:waters"), (3, "en:snacks"),
                           (3, "en:snacks"), (4, "en:snacks"), (5, "en:snacks")])


def test_grades_fill_blank_with_unknown_and_keep_null(spark):
    _, t = _tables(spark)
    got = {r["id"]: (r["nutriscore_grade"], r["nutriscore_score"]) for r in t["nutritional_infos"].collect()}
    assert got == {1: ("a", -5.0), 2: ("unknown", None), 3: ("e", 21.0), 4: (None, 0.5), 5: ("b", 1.0)}


def test_multi_valued_ids_count_distinct_raw_items(spark):
    numbered, _ = _tables(spark)
    got = {(r["column_name"], r["id"]): r["count"]
           for r in multi_valued_ids(numbered, ["brands_tags", "categories_tags"]).collect()}
    assert got == {("brands_tags", 2): 2, ("categories_tags", 1): 3, ("categories_tags", 3): 2}


def test_explode_tags_keeps_raw_items(spark):
    numbered, _ = _tables(spark)
    got = sorted(tuple(r) for r in explode_tags(numbered, "categories_tags").collect())
    assert got == [(1, ""), (1, "en:drinks"), (1, "en:waters"), (3, " en:snacks"), (3, "en:snacks"),
                   (4, "en:snacks"), (5, "en:snacks")]


def test_all_nineteen_tables_exist_with_their_columns(spark):
    _, t = _tables(spark)
    assert len(t) == 19
    assert t["nutritional_values"].columns[0] == "id" and len(t["nutritional_values"].columns) == 116


def test_trim_is_idempotent_and_keeps_inner_characters(spark):
    values = ["- \"Choco\".", "-5", "a-b", "\\x\\", "~[{x}]~", "\tx\t", " x", "---", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(trim_punctuation("v").alias("v"))
    twice = once.select(trim_punctuation("v").alias("v"))
    assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()]
    assert [r[0] for r in once.collect()] == ['"Choco"', "5", "a-b", "x", "x", "\tx\t", " x", "", "", None]


def test_cast_measure_rejects_malformed_numbers(spark):
    values = ["1", "-5", ".5", "12.0", "1,5", "12 g", "NaN", " 3", "-", "?", "<2", "3e0", "1d", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(cast_measure("v")).collect()]
    assert got == [1.0, -5.0, 0.5, 12.0] + [None] * 10


def test_list_split_keeps_empty_items_and_gives_nothing_for_blank(spark):
    df = spark.createDataFrame([("x,,y",), ("a,",), ("",), (None,), ("a, a",)], "v string")
    got = [sorted(r[0]) for r in df.select(clean_items("v")).collect()]
    assert got == [["", "x", "y"], ["", "a"], [], [], ["a", "a"]]


def test_empty_feed_gives_empty_tables(spark):
    feed = clean_feed(make_feed(spark, []))
    numbered = assign_product_ids(feed)
    tables = curated_tables(catalog(numbered))
    assert all(t.count() == 0 for t in tables.values())
    assert numbered.where(F.col("id").isNotNull()).count() == 0


def test_dedup_after_trim_is_opt_in(spark):
    feed = clean_feed(make_feed(spark, EDGE_ROWS))
    default = catalog(feed, ["categories_tags"]).where("size(categories_tags) = 2").collect()
    merged = catalog(feed, ["categories_tags"], dedup_after_trim=True).collect()
    assert sorted(default[0]["categories_tags"]) == ["en:snacks", "en:snacks"]
    assert max(len(r["categories_tags"]) for r in merged if "en:snacks" in r["categories_tags"]) == 1


def test_clean_counts_from_raw_counts(spark, data_dir):
    feed = read_feed(spark, f"{data_dir}/odd/food_feed.parquet")
    plain, reused = clean_value_counts(feed), clean_value_counts(feed, raw=raw_value_counts(feed))
    assert plain.count() > 1000 and plain.exceptAll(reused).isEmpty() and reused.exceptAll(plain).isEmpty()
