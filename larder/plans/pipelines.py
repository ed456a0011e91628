"""End-to-end jobs: import the feed into the curated tables, profile it, refresh it from
delta exports, and run the notebook analyses over the result.

The numbered feed is stored once as Parquet; all 19 curated tables are projections of that
stored copy, so an id names the same product in every table and a table reads only the
columns it needs. Every output is written with replace semantics, so a rerun (also after a
stop part-way) replaces all outputs and gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.layout import LIST_COLUMNS, ONE_ROW_TABLES, TABLES, list_column_of
from larder.operators import analytics as A
from larder.operators import profile as P
from larder.operators.normalize import assign_product_ids, catalog, curated_table
from larder.operators.updates import apply_feed_updates
from larder.session import checkpoint_root
from larder.sources.feed import parse_feed_lines
from larder.sources.tables import Warehouse, export_csv


def table_summary(cat: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """(table_name, row_count, product_count) of the curated tables, from one aggregate
    over the catalog: a tag table has one row per kept item of a product."""
    names = tables or list(TABLES)
    aggs = [F.count("*").alias("n")]
    for t in names:
        tag = list_column_of(t)
        if tag is not None:
            aggs += [F.sum(F.size(tag)).alias(f"{t}__rows"), F.count_if(F.size(tag) > 0).alias(f"{t}__ids")]
    stats = cat.agg(*aggs)
    cells = []
    for t in names:
        if t in ONE_ROW_TABLES:
            rows, ids = F.col("n"), F.col("n")
        else:
            rows, ids = F.col(f"{t}__rows"), F.col(f"{t}__ids")
        cells.append(F.struct(F.lit(t).alias("table_name"),
                              F.coalesce(rows, F.lit(0)).cast("long").alias("row_count"),
                              F.coalesce(ids, F.lit(0)).cast("long").alias("product_count")))
    return stats.select(F.inline(F.array(*cells)))


def store_numbered_feed(feed: DataFrame, warehouse: Warehouse, name: str = "feed") -> DataFrame:
    """Number the feed once and store it, in id order, as table ``name``; returns the
    stored copy with its ids (see :func:`read_numbered_feed`)."""
    return assign_product_ids(feed, warehouse.path(name))


def read_numbered_feed(warehouse: Warehouse, name: str = "feed") -> DataFrame:
    """A numbered feed stored by :func:`store_numbered_feed`, with its ids."""
    return warehouse.read(name)


def write_curated(numbered: DataFrame, warehouse: Warehouse, export_root: str | None = None) -> DataFrame:
    """Write the 19 curated tables (and their CSV exports in id order) from the stored
    numbered feed; returns the table summary, also written as ``import_summary``."""
    cat = catalog(numbered)
    for name in TABLES:
        stored = warehouse.write(curated_table(cat, name), name)
        if export_root is not None:
            export_csv(stored, f"{export_root}/{name}", order_by=[F.col("id").asc()])
    return warehouse.write(table_summary(cat), "import_summary")


def import_feed(spark: SparkSession, feed: DataFrame, root: str, numbered: DataFrame | None = None) -> DataFrame:
    """Number the feed, store it, write the 19 curated tables under ``root``/tables and
    export each one as CSV under ``root``/export. Returns the table summary.

    ``numbered`` is an already stored numbering of the same feed, when one exists."""
    wh = Warehouse(spark, f"{root}/tables")
    if numbered is None:
        numbered = store_numbered_feed(feed, wh)
    return write_curated(numbered, wh, f"{root}/export")


def import_feed_lines(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """The whole import from raw export lines. Parsing validates everything first, so a
    ragged line or differing headers fail the job before any output is touched."""
    feed = parse_feed_lines(lines)
    return import_feed(spark, feed, root)


def refresh_curated_tables(spark: SparkSession, feed: DataFrame, updates: DataFrame, root: str) -> DataFrame:
    """Merge the delta exports into the feed, store the merged feed once (numbered, in id
    order) and rebuild all 19 curated tables from that one snapshot."""
    wh = Warehouse(spark, f"{root}/tables")
    checkpoint_root(spark)
    merged = apply_feed_updates(feed, updates).checkpoint()  # numbering reads it twice
    numbered = store_numbered_feed(merged, wh, "merged_feed")
    return write_curated(numbered, wh, f"{root}/export")


def explore_feed(spark: SparkSession, feed: DataFrame, root: str, numbered: DataFrame | None = None) -> DataFrame:
    """Profile every column before and after cleaning, find multi-valued ids and ids
    repeated in curated tables; write each statistic and export it as CSV by stage.

    Returns (stage, subject, stat_rows) for every column, list column and curated table.
    """
    wh = Warehouse(spark, f"{root}/stats")
    if numbered is None:
        numbered = store_numbered_feed(feed, Warehouse(spark, f"{root}/tables"))
    columns = [c for c in numbered.columns if c != "id"]
    lists = [c for c in columns if c in LIST_COLUMNS]
    raw = wh.write(P.raw_value_counts(numbered, columns), "raw_value_counts")
    stats = {
        "raw": (raw, "column_name", columns),
        "clean": (wh.write(P.clean_value_counts(numbered, columns, raw), "clean_value_counts"), "column_name", columns),
        "multi": (wh.write(P.multi_valued_ids(numbered, lists), "multi_valued_ids"), "column_name", lists),
        "duplicate": (wh.write(P.duplicate_ids(catalog(numbered)), "duplicate_ids"), "table_name", list(TABLES)),
    }
    parts = []
    for stage, (stat, key, subjects) in stats.items():
        export_csv(stat, f"{root}/export/{stage}", partition_by=[key])
        parts.append(P.subject_counts(stat, key, subjects, stage))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return wh.write(out, "explore_summary")


def notebook_analyses(cat: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Every notebook analysis with its default parameters, by name."""
    return {
        "row_count": P.row_count(products),
        "preview_rows": P.preview_rows(products),
        "category_macros": A.category_macros(cat),
        "top_additives": A.top_additives(cat),
        "country_sugar_sample": A.country_sugar_sample(cat),
        "avg_sugar_by_country": A.avg_sugar_by_country(cat),
        "added_sugar_by_category": A.added_sugar_by_category(cat),
        "low_sugar_brands": A.low_sugar_brands(cat),
        "top_ingredients": A.top_ingredients(cat),
        "iron_rich_in_top_categories": A.iron_rich_in_top_categories(cat),
        "nutrient_correlation": A.nutrient_correlation(cat),
        "missing_counts": P.missing_counts(cat),
        "top_origins": A.top_origins(cat),
        "env_grade_by_origin": A.env_grade_by_origin(cat),
        "origin_grade_counts": A.origin_grade_counts(cat),
        "top_environmental_score": A.top_environmental_score(cat),
        "meat_fish_carbon_ranking": A.meat_fish_carbon_ranking(cat),
        "grade_distribution": A.grade_distribution(cat),
    }


def run_notebook_analyses(spark: SparkSession, feed: DataFrame, root: str,
                          numbered: DataFrame | None = None) -> DataFrame:
    """Import the feed, run every analysis over the stored result and write each one as
    a table. Returns (analysis, result_rows)."""
    import_feed(spark, feed, root, numbered)
    tables = Warehouse(spark, f"{root}/tables")
    cat = catalog(numbered if numbered is not None else read_numbered_feed(tables))
    results = Warehouse(spark, f"{root}/analyses")
    rows = []
    for name, df in notebook_analyses(cat, tables.read("product_infos")).items():
        stored = results.write(df, name)
        rows.append(P.row_count(stored).select(F.lit(name).alias("analysis"),
                                               F.col("rows").cast("long").alias("result_rows")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return results.write(out, "analysis_summary")
