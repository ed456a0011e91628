"""Finding products by words, best first, with a stored index.

The index lists every word of every product with its frequency. It is sorted by word, so a search
reads only the row groups that can hold its words. Frequent words are spread over files by product.
Scores weigh rare words and short products higher (BM25).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from larder.sources.tables import Warehouse

TABLES = ("postings", "names", "totals")


@F.pandas_udf(StringType())
def decomposed(text: pd.Series) -> pd.Series:
    """Lower case and Unicode decomposed form (NFD), which Spark has no expression for."""
    return text.str.lower().str.normalize("NFD")


def words(text: Column) -> Column:
    """The runs of letters and digits of a text, in lower case and without accents; NULL has none."""
    plain = F.regexp_replace(decomposed(F.coalesce(text, F.lit(""))), r"\p{M}+", "")
    return F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def build_index(products: DataFrame, index: Warehouse) -> None:
    """Store the words of ``product_name`` and ``ingredients_text`` for every ``id`` in ``index``:
    ``postings`` (word, id, frequency, length), ``names`` and ``totals`` (products, mean length)."""
    index.write(products.select("id", "product_name").repartitionByRange("id").sortWithinPartitions("id"), "names")
    postings = (products.select("id", words(F.concat_ws(" ", "product_name", "ingredients_text")).alias("words"))
                .select("id", F.size("words").alias("length"), F.explode("words").alias("word"))
                .groupBy("word", "id", "length").agg(F.count("*").alias("frequency"))
                .repartitionByRange("word", "id").sortWithinPartitions("word", "id"))
    stored = index.write(postings, "postings")
    # A product's frequencies add up to its length.
    index.write(stored.agg(F.count_distinct("id").alias("products"), F.sum("frequency").alias("words"))
                .select("products", (F.col("words") / F.col("products")).alias("mean_length")), "totals")


def search(index: Warehouse, searches: list[str], k: int = 10) -> DataFrame:
    """(search, rank, id, product_name, score): for each text the ``k`` products that match it best.

    Ties go to the smaller id. A search without words, or with unknown ones only, has no rows."""
    asked = index.spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    terms = [(r["search"], w) for r in asked.select("search", F.array_distinct(words(F.col("search"))).alias("words")).collect()
             for w in r["words"]]
    wanted = index.spark.createDataFrame(terms, "search string, word string")
    found = index.read("postings").where(F.col("word").isin(sorted({w for _, w in terms})))
    counts = found.groupBy("word").agg(F.count("*").alias("n"))  # one row per word asked for
    weight = F.expr("ln(1 + (products - n + 0.5D) / (n + 0.5D)) * 2.2D * frequency"
                    " / (frequency + 1.2D * (0.25D + 0.75D * length / mean_length))")
    best_first = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    best = (found.join(F.broadcast(counts), "word").join(F.broadcast(wanted), "word").crossJoin(F.broadcast(index.read("totals")))
            .groupBy("search", "id").agg(F.round(F.sum(weight), 6).alias("score"))
            .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k))
    return index.read("names").join(F.broadcast(best), "id").select("search", "rank", "id", "product_name", "score")
