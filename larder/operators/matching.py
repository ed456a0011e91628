"""Finding the catalogue entries that describe one product."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from larder.operators.components import connected_components


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Lower case and Unicode composed form (NFC), which Spark has no expression for."""
    return text.str.normalize("NFC").str.lower().str.normalize("NFC")


def name_key(name: Column) -> Column:
    """What two spellings of one name have in common: letters, marks and digits, composed and in
    lower case. NULL for a name without any."""
    return F.nullif(composed(F.regexp_replace(name, r"[^\p{L}\p{M}\p{N}]+", "")), F.lit(""))


def same_products(products: DataFrame) -> DataFrame:
    """(id, group_id, group_size) for every row of ``products`` (``id``, ``code``, ``product_name`` and
    the list ``brands_tags``).

    Products are linked by an equal code, and by an equal name (see :func:`name_key`) together with a
    common brand. All products that links connect are one group, named by its smallest id. Every
    product is linked with the first one of each key it has, so a key of many products costs one
    link each and no pairs are built.
    """
    named = products.where("product_name IS NOT NULL AND brands_tags IS NOT NULL").withColumn("name", name_key(F.col("product_name")))
    keys = (products.where("code IS NOT NULL").select("id", F.struct(F.lit("").alias("brand"), F.col("code").alias("name")).alias("key"))
            .unionByName(named.where("name IS NOT NULL")
                         .select("id", "name", F.explode(F.array_distinct("brands_tags")).alias("brand")).where("brand != ''")
                         .select("id", F.struct("brand", "name").alias("key")))
            .select("id", F.xxhash64("key").alias("k1"), F.xxhash64(F.lit(1), "key").alias("k2")).checkpoint())
    firsts = keys.groupBy("k1", "k2").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    links = keys.join(firsts, ["k1", "k2"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    roots = connected_components(links)
    sizes = roots.groupBy("root").agg((F.count("*") + 1).alias("group_size")).checkpoint()
    # Linked products get their group's size among themselves, so all products are joined only once.
    members = roots.join(sizes, "root").select("node", "root", "group_size").unionByName(
        sizes.select(F.col("root").alias("node"), "root", "group_size"))
    return products.select("id").join(members, F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("root", "id").alias("group_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"))
