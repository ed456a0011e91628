"""Cleaning the feed and splitting it into the 19 curated tables.

The cleaning order is fixed: number the products, split list columns, keep each distinct
raw item once per product, trim, then fill blanks. Every curated table is a projection of
one numbered feed, so ids agree across tables and no table needs a join: a list column is
exploded next to the scalar columns of the same row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import (fill_blank_sql, ident, items_sql, number_sql, raw_items_sql,
                                   trim_sql)
from larder.layout import (LIST_COLUMNS, NULL_TEXT_COLUMNS, NUMERIC_COLUMNS, TABLES,
                           UNKNOWN_COLUMNS, curated_columns, list_column_of)
from larder.operators.ids import number_rows


def feed_order(columns: list[str], key: str = "code") -> list[str]:
    """Sort order of products, as SQL sorted ascending with NULLs last: ``key`` by code
    points, then every other column in table order, compared as text."""
    rest = [c for c in columns if c not in (key, "id")]
    return [ident(key)] + [ident(c) for c in rest]


def assign_product_ids(feed: DataFrame, path: str | None = None) -> DataFrame:
    """Number all feed rows 1..n in barcode order, NULL codes last; repeats keep their own id.

    The ordered feed is stored (at ``path``, or a new folder under the checkpoint root), so
    every curated table built from the result shares the same ids.
    """
    return number_rows(feed, feed_order(feed.columns), "id", path)


def scalar_sql(name: str, x: str | None = None) -> str:
    """A scalar value trimmed, then blank-filled in the columns that have a fill rule."""
    t = trim_sql(ident(name) if x is None else x)
    if name in UNKNOWN_COLUMNS:
        return fill_blank_sql(t, "unknown")
    if name in NULL_TEXT_COLUMNS:
        return fill_blank_sql(t, "null")
    return t


def clean_sql(name: str, dedup_after_trim: bool = False) -> str:
    """The curated form of one feed column: a list becomes an array of trimmed distinct raw
    items, a numeric column a double cast from the untrimmed text, anything else trimmed."""
    if name in LIST_COLUMNS:
        return items_sql(ident(name), dedup_after_trim)
    if name in NUMERIC_COLUMNS:
        return number_sql(ident(name))
    return scalar_sql(name)


def clean_column(name: str) -> Column:
    return F.expr(clean_sql(name)).alias(name)


def catalog(feed: DataFrame, columns: tuple[str, ...] | list[str] | None = None,
            dedup_after_trim: bool = False) -> DataFrame:
    """One row per product with curated columns in their curated form.

    ``feed`` is the quote-neutralized feed, numbered or not (``id`` is carried when
    present). List columns are arrays, so a product's tags travel with its measures and the
    analyses need no joins. ``columns`` limits the catalog to what a job reads. Items are
    deduplicated before trimming, so 'a, a' keeps two equal items; ``dedup_after_trim``
    removes those repeats too.
    """
    wanted = list(columns or curated_columns())
    keep = ["id"] if "id" in feed.columns else []
    return feed.selectExpr(*keep, *[f"{clean_sql(c, dedup_after_trim)} AS {ident(c)}" for c in wanted])


def curated_table(cat: DataFrame, table: str) -> DataFrame:
    """One curated table from the catalog: a projection, with the list column exploded."""
    cols = TABLES[table]
    tag = list_column_of(table)
    return cat.selectExpr("id", *[f"explode({ident(c)}) AS {ident(c)}" if c == tag else ident(c)
                                  for c in cols])


def curated_tables(cat: DataFrame) -> dict[str, DataFrame]:
    """All 19 curated tables, lazily, in layout order."""
    return {t: curated_table(cat, t) for t in TABLES}


def split_columns(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Unpivot the numbered feed into (id, column_name, value), one row per product and
    column, NULLs kept, values unchanged."""
    cols = columns or [c for c in feed.columns if c != "id"]
    return feed.unpivot("id", cols, "column_name", "value")


def trim_all(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(id, column_name, value) with every value trimmed of spaces and punctuation."""
    long = split_columns(feed, columns)
    return long.selectExpr("id", "column_name", f"{trim_sql('value')} AS value")


def fill_blank_unknown(feed: DataFrame) -> DataFrame:
    """Trimmed group and grade columns, with '' replaced by 'unknown'; NULL stays NULL."""
    return feed.selectExpr("id", *[f"{scalar_sql(c)} AS {ident(c)}" for c in UNKNOWN_COLUMNS])


def fill_blank_null_text(feed: DataFrame) -> DataFrame:
    """Trimmed ``no_nutrition_data`` with '' replaced by the text 'null'; NULL stays NULL."""
    return feed.selectExpr("id", *[f"{scalar_sql(c)} AS {ident(c)}" for c in NULL_TEXT_COLUMNS])


def explode_tags(feed: DataFrame, column: str = "additives_tags") -> DataFrame:
    """(id, tag): one row per product and distinct raw item of one list column, untrimmed."""
    return feed.selectExpr("id", f"explode({raw_items_sql(ident(column))}) AS tag")
