"""Merging the feed with its daily delta exports.

The newest version of each product wins: for every code that appears in a delta, the row
with the greatest integer ``last_modified_t`` among the feed's rows and all delta rows of
that code is kept (on equal times a delta row beats the feed, and a later delta file beats
an earlier one). Late and repeated delta rows therefore never overwrite a newer version.
Products without any delta row are kept as they are, repeats included.

The newest version is chosen with ``max_by``, an aggregate that combines partially before
the shuffle, so one code with a huge number of versions does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import ident, sql_string

_INTEGER = r"^-?[0-9]+$"


def _version_key(df: DataFrame, rank: int) -> F.Column:
    t = F.col("last_modified_t")
    seconds = F.when(t.rlike(_INTEGER), t.try_cast("long"))
    file = F.col("delta_file") if "delta_file" in df.columns else F.lit(None).cast("string")
    return F.struct(F.coalesce(seconds, F.lit(-(2 ** 62))).alias("t"), F.lit(rank).alias("rank"),
                    F.coalesce(file, F.lit("")).alias("file"),
                    # Different rows of one time and file: the choice depends on their values only.
                    F.xxhash64(*[ident(c) for c in df.columns if c not in ("id", "delta_file", "_key")]).alias("row"))


def apply_feed_updates(feed: DataFrame, updates: DataFrame) -> DataFrame:
    """The merged feed: same columns as ``feed``; one row per updated code, others unchanged."""
    cols = [c for c in feed.columns if c != "id"]
    names = [ident(c) for c in cols]
    row = "named_struct(" + ", ".join(f"{sql_string(c)}, {ident(c)}" for c in cols) + ")"
    delta = updates.withColumn("_key", _version_key(updates, 1)).selectExpr(*names, "_key")
    codes = delta.select("code").where(F.col("code").isNotNull()).distinct()
    base = feed.selectExpr(*names)
    touched = base.join(codes, "code", "left_semi").withColumn("_key", _version_key(base, 0))
    untouched = base.join(codes, "code", "left_anti")
    newest = (touched.unionByName(delta)
              .groupBy("code")
              .agg(F.expr(f"max_by({row}, _key)").alias("_row"))
              .selectExpr(*[f"_row.{n}" for n in names]))
    return untouched.unionByName(newest)
