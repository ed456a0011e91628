"""Data-quality profiles of the feed and the curated tables.

Per-column statistics are computed from one scan: the wide rows are unpivoted inside the
scan's stage and aggregated at once (partial aggregation before the shuffle), so the
number of scans does not grow with the number of columns and the long form is never stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import ident, is_number_sql, items_sql, number_sql, raw_items_sql, sql_string, trim_sql
from larder.layout import (GRADES, LIST_COLUMNS, MEASURES, NULL_TEXT_COLUMNS, NUMERIC_COLUMNS, ONE_ROW_TABLES, TABLES,
                           UNKNOWN_COLUMNS, list_column_of)
from larder.operators.normalize import scalar_sql


def raw_value_counts(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, value, count) for every value of every column, NULL as its own group."""
    cols = columns or [c for c in feed.columns if c != "id"]
    long = feed.selectExpr(*[ident(c) for c in cols]).unpivot([], cols, "column_name", "value")
    return long.groupBy("column_name", "value").count()


def cleaned_values(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(id, column_name, value) after cleaning: list columns give their trimmed distinct raw
    items (no row for a NULL list), other columns one trimmed, blank-filled value each.

    The raw cells are unpivoted first and each narrow cell is cleaned by the rule of its
    column, so no wide row of per-column arrays is ever built."""
    cols = columns or [c for c in feed.columns if c != "id"]
    keep = ["id"] if "id" in feed.columns else []
    long = feed.selectExpr(*keep, *[ident(c) for c in cols]).unpivot(keep, cols, "column_name", "value")
    return _clean_cells(long, cols, keep)


def _clean_cells(long: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """``long`` (``column_name``, ``value`` and the columns ``keep``) with its values cleaned, one row each."""
    rules = []
    for names, rule in (([c for c in cols if c in LIST_COLUMNS], items_sql("value")),
                        ([c for c in cols if c in UNKNOWN_COLUMNS], f"array({scalar_sql(UNKNOWN_COLUMNS[0], 'value')})"),
                        ([c for c in cols if c in NULL_TEXT_COLUMNS],
                         f"array({scalar_sql(NULL_TEXT_COLUMNS[0], 'value')})")):
        if names:
            rules.append(f"WHEN column_name IN ({', '.join(sql_string(c) for c in names)}) THEN {rule}")
    plain = f"array({trim_sql('value')})"
    values = f"CASE {' '.join(rules)} ELSE {plain} END" if rules else plain
    return long.selectExpr(*keep, "column_name", f"explode({values}) AS value")


def clean_value_counts(feed: DataFrame, columns: list[str] | None = None, raw: DataFrame | None = None) -> DataFrame:
    """(column_name, value, count) of the cleaned values of every column.

    With the stored :func:`raw_value_counts` of the same columns as ``raw``, every distinct cell is
    cleaned only once, as what a cell gives depends on nothing but its column and text."""
    cols = columns or [c for c in feed.columns if c != "id"]
    if raw is not None:
        return _clean_cells(raw, cols, ["count"]).groupBy("column_name", "value").agg(F.sum("count").alias("count"))
    return cleaned_values(feed.selectExpr(*[ident(c) for c in cols]), cols).groupBy("column_name", "value").count()


def multi_valued_ids(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, id, count): products whose list column holds more than one distinct
    raw item. A per-row array size, so no shuffle is needed."""
    cols = columns or [c for c in feed.columns if c in LIST_COLUMNS]
    cells = ", ".join(f"named_struct('column_name', {sql_string(c)}, "
                      f"'count', CAST(size({raw_items_sql(ident(c))}) AS BIGINT))" for c in cols)
    return (feed.selectExpr("id", f"inline(filter(array({cells}), x -> x.count > 1))")
            .select("column_name", "id", "count"))


def duplicate_ids(cat: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """(table_name, id, count): ids holding more than one row of a curated table.

    A product's rows in a tag table are its kept items, so the count is the size of its
    item array: no shuffle. One-row-per-product tables never qualify.
    """
    names = [t for t in (tables or list(TABLES)) if t not in ONE_ROW_TABLES and list_column_of(t) in cat.columns]
    if not names:
        return cat.sparkSession.createDataFrame([], "table_name string, id bigint, count bigint")
    cells = ", ".join(f"named_struct('table_name', {sql_string(t)}, "
                      f"'count', CAST(size({ident(list_column_of(t))}) AS BIGINT))" for t in names)
    return (cat.selectExpr("id", f"inline(filter(array({cells}), x -> x.count > 1))")
            .select("table_name", "id", "count"))


def duplicate_ids_of_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, count) for stored curated tables, by grouping each one on id."""
    parts = [t.groupBy("id").count().where(F.col("count") > 1)
             .select(F.lit(name).alias("table_name"), "id", "count")
             for name, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


MISSING_MEASURES = ("proteins_100g", "sugars_100g", "carbohydrates_100g", "energy_kcal_100g")


def missing_counts(cat: DataFrame) -> DataFrame:
    """One row: products, and products missing proteins, sugars, carbohydrates or kcal."""
    return cat.agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("proteins_100g").isNull()).alias("missing_proteins"),
        F.count_if(F.col("sugars_100g").isNull()).alias("missing_sugars"),
        F.count_if(F.col("carbohydrates_100g").isNull()).alias("missing_carbohydrates"),
        F.count_if(F.col("energy_kcal_100g").isNull()).alias("missing_energy_kcal"))


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count("*").alias("rows"))


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Any n rows of a table."""
    return df.limit(n)


def distinct_grades(cat: DataFrame) -> DataFrame:
    """Every distinct nutrition grade, NULL included, flagged when it is a training label."""
    return (cat.select("nutriscore_grade").distinct()
            .select("nutriscore_grade",
                    F.coalesce(F.col("nutriscore_grade").isin(list(GRADES)), F.lit(False)).alias("is_label")))


def duplicate_codes(feed: DataFrame) -> DataFrame:
    """Codes on more than one feed row, with their number of rows and of distinct versions.

    Two aggregates: first on every column (so the rows of one hot code spread over many
    partitions and identical rows collapse map-side), then on the code alone over the
    much smaller set of versions.
    """
    cols = [c for c in feed.columns if c != "id"]
    versions = feed.where(F.col("code").isNotNull()).groupBy(*cols).count()
    return (versions.groupBy("code")
            .agg(F.sum("count").cast("long").alias("rows"), F.count("*").cast("long").alias("distinct_versions"))
            .where(F.col("rows") > 1))


def cast_measures(feed: DataFrame, columns=NUMERIC_COLUMNS) -> DataFrame:
    """(id, column_name, value) for every numeric column of every product; text that is not a
    plain number gives NULL."""
    cells = ", ".join(f"named_struct('column_name', {sql_string(c)}, 'value', {number_sql(ident(c))})"
                      for c in columns)
    return feed.selectExpr("id", f"inline(array({cells}))").select("id", "column_name", "value")


def unparseable_measures(feed: DataFrame, columns=NUMERIC_COLUMNS) -> DataFrame:
    """(id, column_name, raw_value) for numeric values present but not plain numbers.

    Only the bad cells leave the row: each row filters its own array of candidates.
    """
    cells = ", ".join(f"named_struct('column_name', {sql_string(c)}, 'raw_value', {ident(c)})"
                      for c in columns)
    bad = f"filter(array({cells}), x -> x.raw_value IS NOT NULL AND NOT {is_number_sql('x.raw_value')})"
    return feed.selectExpr("id", f"inline({bad})").select("id", "column_name", "raw_value")


def implausible_products(values: DataFrame) -> DataFrame:
    """(id, rule) for every rule that a product's nutrition values break, from the table of
    measures as numbers. A missing value breaks no rule and adds nothing to the sum of macros.

    The sum is taken over decimals, so that 33.3, 33.3 and 33.4 are exactly 100. Values of ten
    million and more don't fit into them and are added as doubles.
    """
    macros = ("fat_100g", "carbohydrates_100g", "proteins_100g")
    exact = " + ".join(f"try_cast(coalesce({c}, 0D) AS decimal(35, 28))" for c in macros)
    rough = " + ".join(f"coalesce({c}, 0D)" for c in macros)
    rules = {
        "negative_value": f"least({', '.join(map(ident, MEASURES))}) < 0",
        "macros_over_100": f"coalesce({exact} > 100, {rough} > 100)",
        "saturated_fat_over_fat": "saturated_fat_100g > fat_100g",
        "sugars_over_carbohydrates": "sugars_100g > carbohydrates_100g",
        "added_sugars_over_sugars": "added_sugars_100g > sugars_100g",
    }
    broken = ", ".join(f"if({rule}, {sql_string(name)}, NULL)" for name, rule in rules.items())
    return values.selectExpr("id", f"explode(array_compact(array({broken}))) AS rule")


def approx_distinct_values(feed: DataFrame, lg_k: int = 14, exact_below: int = 200) -> DataFrame:
    """(column_name, approx_distinct): estimated distinct non-NULL values of every column.

    One global aggregate keeps a HyperLogLog sketch per column (2^lg_k buckets, about 0.8%
    standard error at 14): each task holds one bounded sketch per column and only sketches
    are shuffled. Columns estimated below ``exact_below`` are then counted exactly with a
    second global aggregate of their distinct values, whose size that estimate bounds.
    Only one number per column reaches the driver.
    """
    cols = [c for c in feed.columns if c != "id"]
    est = feed.selectExpr(*[f"hll_sketch_estimate(hll_sketch_agg({ident(c)}, {lg_k})) AS {ident(c)}"
                            for c in cols]).first()
    counts = {c: int(est[c] or 0) for c in cols}
    small = [c for c in cols if counts[c] < exact_below]
    if small:
        exact = feed.selectExpr(*[f"size(collect_set({ident(c)})) AS {ident(c)}" for c in small]).first()
        counts.update({c: int(exact[c]) for c in small})
    return feed.sparkSession.createDataFrame([(c, counts[c]) for c in cols],
                                             "column_name string, approx_distinct bigint")


def subject_counts(stat: DataFrame, key: str, subjects: list[str], stage: str) -> DataFrame:
    """(stage, subject, stat_rows): rows per subject of a statistic, 0 for absent subjects."""
    spark = stat.sparkSession
    names = spark.createDataFrame([(s,) for s in subjects], "subject string")
    counts = stat.groupBy(F.col(key).alias("subject")).agg(F.count("*").alias("stat_rows"))
    return (names.join(counts, "subject", "left")
            .select(F.lit(stage).alias("stage"), "subject",
                    F.coalesce("stat_rows", F.lit(0)).cast("long").alias("stat_rows")))

