"""The versions of every product over time, with their periods and what changed.

A version is one modification time of one code, in the feed or in a delta export. Which row stands
for it, and what changed since the version before, follows from the data alone, not from the order
in which exports arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import ident, integer_sql, sql_string


def product_history(feed: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per code and modification time: the columns of ``feed`` (all text), ``version`` (from 1
    for each code), ``valid_from``, ``valid_to`` (NULL for the latest) and ``changed_columns``, the
    names of the columns that differ from the version before.

    Of several rows of one version a row of ``updates`` is taken rather than one of ``feed``, and
    among equals the first in feed order (column by column, NULLs last). Rows without a code or an
    integer time are left out. Repeats are merged before the shuffle; the versions of one code are
    compared in time order.
    """
    names = [c for c in feed.columns if c != "id"]
    # A row as text values that sort in feed order: '0' and the value, or '1' for NULL.
    values = "array(" + ", ".join(f"coalesce(concat('0', {ident(c)}), '1')" for c in names) + ")"
    both = [df.selectExpr("code", f"{integer_sql('last_modified_t')} AS valid_from", f"{source} AS source", f"{values} AS row")
            for source, df in enumerate((updates, feed))]
    versions = (both[0].unionByName(both[1]).where("code IS NOT NULL AND valid_from IS NOT NULL")
                .groupBy("code", "valid_from").agg(F.min(F.struct("source", "row")).alias("first"))
                .select("code", "valid_from", "first.row"))
    in_time = Window.partitionBy("code").orderBy("valid_from")
    compared = versions.select("row", "valid_from", F.row_number().over(in_time).cast("long").alias("version"),
                               F.lead("valid_from").over(in_time).alias("valid_to"), F.lag("row").over(in_time).alias("before"))
    listed = ", ".join(map(sql_string, names))
    return compared.selectExpr(
        *[f"CASE WHEN row[{i}] != '1' THEN substring(row[{i}], 2) END AS {ident(c)}" for i, c in enumerate(names)],
        "version", "valid_from", "valid_to",
        f"filter(array({listed}), (name, i) -> coalesce(row[i] != before[i], false)) AS changed_columns")
