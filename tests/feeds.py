"""Small feeds built by the tests. Every value is made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from larder.layout import FEED_COLUMNS


def feed_schema(columns=FEED_COLUMNS) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def make_feed(spark: SparkSession, rows: list[dict], columns=FEED_COLUMNS) -> DataFrame:
    """A feed with every column as text; columns missing from a row are NULL."""
    data = [tuple(r.get(c) for c in columns) for r in rows]
    return spark.createDataFrame(data, feed_schema(columns))


# The five-row edge-case feed: stray quotes, punctuation-only names, repeated and empty
# list items, a NULL code, a junk grade and a score starting with '.'.
EDGE_ROWS = [
    {"code": "003", "url": "u3", "product_name": '"Choco" bar.', "brands_tags": "acme,acme",
     "brand_owner": "Acme", "categories_tags": "en:snacks, en:snacks", "nutriscore_grade": "e",
     "nutriscore_score": "21"},
    {"code": "001", "url": "u1", "product_name": "- Water (still)", "brand_owner": "Aqua",
     "categories_tags": "en:drinks,,en:waters", "nutriscore_grade": "a", "nutriscore_score": "-5"},
    {"code": "002", "url": "u2", "product_name": "???", "brands_tags": "acme,zed",
     "nutriscore_grade": "-"},
    {"code": "010", "url": "u10", "brands_tags": "zed", "categories_tags": "en:snacks",
     "nutriscore_score": ".5"},
    {"url": "u5", "product_name": "Orphan", "brands_tags": "zed", "categories_tags": "en:snacks",
     "nutriscore_grade": "b", "nutriscore_score": "1"},
]
