"""Reading raw exports, validating them, and writing CSV exports."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from larder.sources.feed import (FeedFormatError, normalized_names, parse_feed_lines, ragged_lines,
                                 read_raw_feed)
from larder.sources.tables import Warehouse, export_csv, export_in_id_order

# Export lines below are made up for the tests, ragged ones included on purpose.
HEADER = "code\tproduct-name\tSaturated-Fat_100g"


def _write_tsv(folder, name, lines, compress=False):
    os.makedirs(folder, exist_ok=True)
    text = "\n".join(lines) + "\n"
    path = f"{folder}/{name}"
    if compress:
        with gzip.open(path + ".gz", "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)


def test_raw_feed_reads_gzip_with_normalized_names_and_quotes_as_data(spark, scratch):
    _write_tsv(f"{scratch}/in", "feed.tsv", [HEADER, '001\t"Choco" bar\t1.5', "002\t\t"], compress=True)
    df = read_raw_feed(spark, f"{scratch}/in")
    assert df.columns == ["code", "product_name", "saturated_fat_100g"]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("001", "_Choco_ bar", "1.5"), ("002", None, None)]


def test_raw_feed_fails_on_a_ragged_line(spark, scratch):
    _write_tsv(f"{scratch}/in", "feed.tsv", [HEADER, "001\tA\t1", "002\tB"])
    with pytest.raises(Exception):
        read_raw_feed(spark, f"{scratch}/in").collect()


def test_colliding_header_names_fail():
    with pytest.raises(FeedFormatError):
        normalized_names(["sugars-100g", "sugars_100g"])


def _lines(spark, files):
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_number bigint, line string")


def test_feed_lines_parse_and_ragged_lines_are_found(spark):
    ok = _lines(spark, {"a.tsv": [HEADER, "1\tx\t2", "2\t\t"], "b.tsv": [HEADER, '3\t"q"\t.5']})
    feed = parse_feed_lines(ok)
    assert sorted(tuple(r) for r in feed.collect()) == [("1", "x", "2"), ("2", None, None), ("3", "_q_", ".5")]
    bad = _lines(spark, {"a.tsv": [HEADER, "1\tx", "2\ty\tz\tw", "3\t\t"]})
    got = sorted((r["line_number"], r["field_count"], r["expected_count"]) for r in ragged_lines(bad).collect())
    assert got == [(2, 2, 3), (3, 4, 3)]
    with pytest.raises(FeedFormatError):
        parse_feed_lines(bad)


def test_feed_lines_with_different_headers_fail(spark):
    bad = _lines(spark, {"a.tsv": [HEADER, "1\tx\t2"], "b.tsv": ["code\tname", "2\ty"]})
    with pytest.raises(FeedFormatError):
        parse_feed_lines(bad)


def test_csv_export_keeps_null_and_empty_apart(spark, scratch):
    df = spark.createDataFrame([(2, ""), (1, None), (3, 'a,"b"'), (4, " x ")], "id bigint, v string")
    export_csv(df, f"{scratch}/out", order_by=[F.col("id")])
    files = sorted(f for f in os.listdir(f"{scratch}/out") if f.endswith(".csv"))
    lines = []
    for f in files:
        with open(f"{scratch}/out/{f}", encoding="utf-8") as fh:
            body = fh.read().splitlines()
        assert body[0] == "id,v"
        lines += body[1:]
    assert lines == ["1,", '2,""', '3,"a,""b"""', "4, x "]


def test_export_in_id_order_numbers_lines(spark, scratch):
    df = spark.createDataFrame([(i % 7 + 1, str(i)) for i in range(30)], "id bigint, v string")
    got = export_in_id_order(df, f"{scratch}/out").orderBy("line_number").collect()
    assert [r["line_number"] for r in got] == list(range(1, 31))
    assert [r["id"] for r in got] == sorted(r["id"] for r in got)
    files = sorted(f for f in os.listdir(f"{scratch}/out") if f.endswith(".csv"))
    ids = []
    for f in files:
        with open(f"{scratch}/out/{f}", encoding="utf-8") as fh:
            ids += [int(line.split(",")[0]) for line in fh.read().splitlines()[1:]]
    assert ids == sorted(ids) and len(ids) == 30


def test_stored_tables_are_exposed_as_views(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/tables")
    wh.write(spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string"), "labels")
    wh.register_views(["labels"])
    assert spark.sql("SELECT count(*) FROM off_labels").first()[0] == 2
