"""Dense ordered numbering: exactly 1..n in sort order under any partitioning and skew."""

from pathlib import Path

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.operators.ids import number_rows
from larder.session import checkpoint_root

keys = st.one_of(st.none(), st.sampled_from(["", "0", "00", "1", "10", "9", "a", "é", "é"]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(keys, keys), max_size=40), parts=st.integers(1, 6))
def test_numbers_are_dense_and_ordered(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v string").repartition(parts)
    got = number_rows(df, ["k", "v"], "id").collect()
    assert sorted(r["id"] for r in got) == list(range(1, len(rows) + 1))

    def key(r):
        return tuple((x is None, (x or "").encode()) for x in (r["k"], r["v"]))

    by_id = sorted(got, key=lambda r: r["id"])
    assert [key(r) for r in by_id] == sorted(key(r) for r in rows_as_dicts(rows))


def rows_as_dicts(rows):
    return [{"k": k, "v": v} for k, v in rows]


def test_one_hot_key_is_spread_over_partitions(spark, scratch):
    # A third of the rows share one key; the scan position still splits them.
    n = 3000
    df = spark.range(n).select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
        F.col("id").cast("string")).alias("k"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_rows(df, ["k"], "id", path=f"{scratch}/numbered")
        files = spark.read.parquet(f"{scratch}/numbered").groupBy("_metadata.file_name").count()
        sizes = [r["count"] for r in files.collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(sizes) > 3 and max(sizes) < n / 3
    ids = numbered.agg(F.min("id"), F.max("id"), F.count_distinct("id")).first()
    assert tuple(ids) == (1, n, n)


def test_ids_are_stored_over_several_files(spark, scratch, small_files):
    df = spark.range(5000).select(F.format_string("%05d", F.col("id") * 7 % 5000).alias("k")).repartition(5)
    path = f"{scratch}/stored"
    number_rows(df, ["k"], "id", path)
    stored = spark.read.parquet(path)
    assert stored.select("_metadata.file_name").distinct().count() > 1
    assert stored.where("id != cast(k AS long) + 1").count() == 0 and stored.count() == 5000


def test_partitioning_key_is_short(spark, scratch):
    # Spark's driver gets a sample of the partitioning key, so the wide column must not be in it.
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        df = spark.range(2000).selectExpr(*[f"id % {m} AS k{m}" for m in (2, 3, 5, 7)], "repeat(id, 2000) AS wide")
        got = number_rows(df, ["k2", "k3", "k5", "k7", "wide"], "id", f"{scratch}/wide")
        assert got.agg(F.max("id"), F.count_distinct("id")).first() == (2000, 2000)
        rows = got.orderBy("id").select("k2", "k3", "k5", "k7", "wide").collect()
        assert rows == sorted(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_wide_rows_are_stored_once_and_without_a_checkpoint(spark, scratch):
    # 50,000 rows with NULLs and repeats among the leading columns, as several ranges.
    df = spark.range(50_000).selectExpr("if(id % 50 = 0, NULL, CAST(id * 7919 % 40009 AS string)) AS a", "id % 3 AS b",
                                        "if(id % 2 = 0, NULL, 'x') AS c", "'y' AS d", "CAST(id AS string) AS e")
    order = ["a", "b", "c", "d", "e"]
    checkpoint_root(spark)
    checkpoints = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(checkpoints.glob("rdd-*"))
    got = number_rows(df, order, "id", f"{scratch}/stored")
    assert checkpoints.exists() and set(checkpoints.glob("rdd-*")) == before
    window = Window.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    expected = df.withColumn("id", F.row_number().over(window).cast("long")).select("id", *order)
    assert got.count() == 50_000 and got.exceptAll(expected).isEmpty()
    assert got.select("_metadata.file_name").distinct().count() > 1


def test_any_text_survives_the_numbering(spark, scratch):
    # Texts made up for the test: missing and empty ones, quotes, line breaks and control characters.
    odd = [None, "", "null", '"', "\\", "\\n", "a\r\nb", "\t", "\0", "\x01\x7f", "[1,2]", "é\u2028😀", " x "]
    rows = [(i, f"{i % 7}", *(odd[(i + k) % len(odd)] for k in range(5))) for i in range(3 * len(odd))]
    df = spark.createDataFrame(rows, "n int, a string, b string, c string, `d.e` string, f string, g string")
    got = number_rows(df, [f"`{c}`" for c in df.columns], "id", f"{scratch}/odd").orderBy("id").collect()
    assert [tuple(r) for r in got] == [(i + 1, *r) for i, r in enumerate(rows)]
