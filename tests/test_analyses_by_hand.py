"""Analyses on small inputs with results worked out by hand."""

from pyspark.sql import functions as F

from larder.layout import MEASURES
from larder.operators import analytics as A
from larder.operators.profile import cast_measures, duplicate_codes, implausible_products, unparseable_measures
from larder.operators.updates import apply_feed_updates
from larder.sources.tables import export_in_id_order


def test_a_constant_measure_has_no_correlation(spark):
    rows = spark.range(1000).repartition(7).select(F.lit(0.1).alias("a"), F.col("id").cast("double").alias("b"))
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in A.nutrient_correlation(rows, ["a", "b"]).collect()}
    assert got == {("a", "a"): None, ("a", "b"): None, ("b", "a"): None, ("b", "b"): 1.0}


def test_one_huge_value_does_not_fail_the_brand_means(spark):
    cat = spark.createDataFrame([(["x"], 1e20), (["x"], 2.0), (["y"], 1.0), (["y"], 1.01), (["z"], 11.0), (["w"], -1e30)],
                                "brands_tags array<string>, sugars_100g double")
    assert [tuple(r) for r in A.low_sugar_brands(cat).collect()] == [("y", 1.01), ("w", -1e30)]


def test_export_lines_follow_ids_over_all_part_files(spark, scratch, small_files):
    table = spark.range(3000).select((F.col("id") * 7 % 3000 + 1).alias("id"), F.lit("v").alias("v")).repartition(6)
    lines = export_in_id_order(table, f"{scratch}/csv")
    assert lines.where("id != line_number").count() == 0 and lines.count() == 3000
    files = spark.read.text(f"{scratch}/csv").select("_metadata.file_name").distinct().collect()
    assert len(files) >= 4
    written = []
    for name in sorted(r[0] for r in files):
        with open(f"{scratch}/csv/{name}") as file:
            written += [int(line.split(",")[0]) for line in file.read().splitlines()[1:]]
    assert written == list(range(1, 3001))


def test_measures_and_their_rejects_keep_the_original_text(spark):
    feed = spark.createDataFrame([(1, "+5", '1"2'), (2, "5.", None), (3, "5\n", ".5")], "id long, a string, b string")
    got = {(r["id"], r["column_name"]): r["value"] for r in cast_measures(feed, ["a", "b"]).collect()}
    assert got == {(1, "a"): 5.0, (1, "b"): None, (2, "a"): 5.0, (2, "b"): None, (3, "a"): None, (3, "b"): 0.5}
    assert sorted(map(tuple, unparseable_measures(feed, ["a", "b"]).collect())) == [(1, "b", '1"2'), (3, "a", "5\n")]


def test_versions_of_a_code_differ_by_any_sign(spark):
    feed = spark.createDataFrame([("1", 'a"'), ("1", "a_"), ("1", "a_"), ("2", "x"), (None, "y"), (None, "y")],
                                 "code string, name string")
    assert [tuple(r) for r in duplicate_codes(feed).collect()] == [("1", 3, 2)]


def test_merge_of_equal_times_does_not_depend_on_order(spark):
    schema = "code string, last_modified_t string, name string"
    feed = spark.createDataFrame([("1", "5", "old")], schema)
    rows = [("d", "1", "9", f"n{i}") for i in range(20)]
    winners = {apply_feed_updates(feed, spark.createDataFrame(r, "delta_file string, " + schema).repartition(n)).first()["name"]
               for r, n in ((rows, 1), (rows[::-1], 3), (rows, 7))}
    assert len(winners) == 1


def test_implausible_products_break_named_rules(spark):
    products = [
        {"fat_100g": 33.3, "carbohydrates_100g": 33.3, "proteins_100g": 33.4},
        {"fat_100g": 33.3, "carbohydrates_100g": 33.3, "proteins_100g": 33.41},
        {"fat_100g": 1e30},
        {"sodium_100g": -0.1, "saturated_fat_100g": 2.0, "fat_100g": 1.0},
        {"sugars_100g": 5.0, "carbohydrates_100g": 4.0, "added_sugars_100g": 6.0},
        {"sugars_100g": 5.0, "carbohydrates_100g": 5.0, "saturated_fat_100g": 1.0},
        {},
    ]
    values = spark.createDataFrame([(i, *[p.get(c) for c in MEASURES]) for i, p in enumerate(products)],
                                   "id long, " + ", ".join(f"`{c}` double" for c in MEASURES))
    assert sorted(map(tuple, implausible_products(values).collect())) == [
        (1, "macros_over_100"), (2, "macros_over_100"), (3, "negative_value"), (3, "saturated_fat_over_fat"),
        (4, "added_sugars_over_sugars"), (4, "sugars_over_carbohydrates")]
