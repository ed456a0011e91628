"""Reading the product feed: as a Parquet table, as raw tab-separated export files, or
as a table of raw export lines.

Every reader returns the feed with curated column names and every '"' replaced by '_'
(a stray quote in the source can never merge fields or rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from larder.functions.text import ident, normalize_name, quotes_sql


class FeedFormatError(ValueError):
    """The raw feed is malformed: ragged lines, differing headers or colliding names."""


def normalized_names(columns: list[str]) -> list[str]:
    """Curated names for raw header names; fails when two raw names give the same name."""
    names = [normalize_name(c) for c in columns]
    seen: dict[str, str] = {}
    for raw, name in zip(columns, names):
        if name in seen:
            raise FeedFormatError(f"columns {seen[name]!r} and {raw!r} both normalize to {name!r}")
        seen[name] = raw
    return names


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its curated name, in one projection."""
    return df.toDF(*normalized_names(df.columns))


def clean_feed(df: DataFrame, skip: tuple[str, ...] = ("id",)) -> DataFrame:
    """Curated names and '"' replaced by '_' in every string column, in one projection."""
    names = normalized_names(df.columns)
    return df.selectExpr(*[
        f"{quotes_sql(ident(raw)) if (raw not in skip and isinstance(t, StringType)) else ident(raw)} "
        f"AS {ident(name)}"
        for (raw, t), name in zip(((f.name, f.dataType) for f in df.schema.fields), names)])


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Load a feed stored as Parquet: curated names, quotes neutralized."""
    return clean_feed(spark.read.parquet(path))


def read_raw_feed(spark: SparkSession, path: str) -> DataFrame:
    """Load tab-separated export files (plain or gzip) with one header line each.

    All columns are text and an empty field is NULL. Quoting is off: a double quote is
    data. A line with the wrong number of fields fails the load (FAILFAST), checked on all
    columns when the result is written.
    """
    header = spark.read.option("sep", "\t").option("quote", "\u0000").csv(path).first()
    if header is None:
        raise FeedFormatError(f"no header line in {path}")
    raw_names = [h if h is not None else "" for h in header]
    schema = StructType([StructField(n, StringType(), True) for n in raw_names])
    df = (spark.read.option("sep", "\t").option("header", "true").option("quote", "\u0000")
          .option("escape", "\u0000").option("mode", "FAILFAST").option("enforceSchema", "false")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .schema(schema).csv(path))
    return clean_feed(df)


def _fields(line):
    return F.split(line, "\t", -1)


def ragged_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from the header of their own file.

    ``lines`` has ``source_file``, ``line_number`` (1 is the header) and ``line``.
    Output: source_file, line_number, field_count, expected_count, line.
    """
    counted = lines.select("source_file", "line_number", "line",
                           F.size(_fields(F.col("line"))).alias("field_count"))
    headers = (counted.where(F.col("line_number") == 1)
               .select("source_file", F.col("field_count").alias("expected_count")))
    data = counted.where(F.col("line_number") > 1)
    # One header row per file: a small side that adaptive execution broadcasts.
    return (data.join(headers, "source_file", "inner")
            .where(F.col("field_count") != F.col("expected_count"))
            .select("source_file", "line_number", F.col("field_count").cast("int"),
                    F.col("expected_count").cast("int"), "line"))


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse raw export lines into the feed, failing on any malformed input.

    Checks, before anything is parsed, that every file has a header, that all headers are
    equal and that no data line is ragged; raises :class:`FeedFormatError` otherwise. Only
    at most two header lines and one ragged line reach the driver.
    Every line must be there once, as repeats are not looked for: that would shuffle all lines.
    Values are split at tabs; an empty field is NULL; quotes are data (then neutralized).
    """
    headers = (lines.where(F.col("line_number") == 1)
               .groupBy("line").agg(F.count_distinct("source_file").alias("files")))
    distinct_headers = headers.limit(2).collect()
    if len(distinct_headers) != 1:
        raise FeedFormatError(f"expected one common header line, found {len(distinct_headers)}")
    header = distinct_headers[0]["line"]
    raw_names = header.split("\t")
    files = lines.select("source_file").distinct().count()
    if distinct_headers[0]["files"] != files:
        raise FeedFormatError("some export files have no header line")
    bad = ragged_lines(lines).limit(1).collect()
    if bad:
        r = bad[0]
        raise FeedFormatError(
            f"ragged line {r['source_file']}:{r['line_number']} has {r['field_count']} fields, "
            f"expected {r['expected_count']}")
    names = normalized_names(raw_names)
    fields = _fields(F.col("line"))
    data = lines.where(F.col("line_number") > 1).select(fields.alias("f"))
    cells = [quotes_sql("nullif(f[%d], '')" % i) for i in range(len(names))]
    return data.selectExpr(*[f"{c} AS {ident(n)}" for c, n in zip(cells, names)])
