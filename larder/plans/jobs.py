"""Ready-to-run jobs, one per query, each taking a session and the folder that holds the
input tables (``food_feed.parquet``, ``feed_updates.parquet``, ``feed_lines.parquet``).

Jobs that write tables put them in the workspace (the ``larder.workspace`` setting, by
default a folder inside the session's shared ``spark.checkpoint.dir``), in a folder named
after the input folder and the job, and replace what an earlier run wrote there. The numbered feed and the fitted grade model are
kept per version of the source files (a digest of their names, sizes and modification
times), so all jobs over the same input share one numbering and one model.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import ident
from larder.layout import TABLES, TAG_TABLES, list_column_of
from larder.operators import analytics as A
from larder.operators import model as M
from larder.operators import profile as P
from larder.operators.categories import held_out_accuracy, predict_categories
from larder.operators.history import product_history
from larder.operators.matching import same_products
from larder.operators.search import TABLES as INDEX_TABLES, build_index, search
from larder.operators.sessions import contributor_sessions as _sessions, edits
from larder.operators.spellings import spelling_variants
from larder.operators.normalize import (catalog, curated_table, explode_tags as _explode_tags,
                                        fill_blank_null_text as _fill_null,
                                        fill_blank_unknown as _fill_unknown, split_columns as _split, trim_all)
from larder.operators.updates import apply_feed_updates as merge_updates
from larder.plans import pipelines
from larder.session import workspace_root
from larder.sources.feed import (clean_feed, normalize_headers as _normalize, normalized_names, parse_feed_lines,
                                 ragged_lines, read_feed)
from larder.sources.tables import Warehouse, export_in_id_order
from larder.streaming.daily_updates import daily_update_counts as _daily_counts
from larder.streaming.grade_alerts import grade_change_alerts as _grade_alerts


def feed_path(source_dir: str, table: str = "food_feed") -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def job_root(spark: SparkSession, source_dir: str, job: str) -> str:
    """Output folder of one job for one input folder, under the shared checkpoint folder."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{workspace_root(spark)}/{tag}/{job}"


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, feed_path(source_dir))


def _catalog(spark: SparkSession, source_dir: str, *columns: str, present: tuple[str, ...] = ()) -> DataFrame:
    """The catalog of the feed, limited to ``columns`` and without ids: analyses that do not
    report ids need no numbering.

    ``present`` names raw columns an analysis needs non-NULL (a NULL list explodes to no row,
    a NULL measure casts to NULL). Filtering them before cleaning changes no result and
    lets the Parquet scan skip row groups and pages on its statistics."""
    feed = _feed(spark, source_dir)
    if present:
        feed = feed.where(" AND ".join(f"{ident(c)} IS NOT NULL" for c in present))
    return catalog(feed, columns or None)


# Version of the stored numbering and model layout; part of every stored folder's key, so
# a change to how they are built never reuses what an older build stored.
STORE_VERSION = "5"


def source_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the files behind ``path``: names, sizes and modification times.

    Read from Spark's file metadata columns; only one row per file reaches the driver."""
    files = (spark.read.parquet(path)
             .select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
             .distinct().collect())
    text = STORE_VERSION + "|" + "|".join(sorted(f"{r[0]}:{r[1]}:{r[2]}" for r in files))
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` if a completed write left it there, else None."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _numbered_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed's original text with product ids, numbered once per version of the source files
    and stored; every job of the same input reuses it, so ids agree across all jobs and tables."""
    version = source_fingerprint(spark, feed_path(source_dir))
    wh = Warehouse(spark, f"{job_root(spark, source_dir, 'numbered')}/{version}")
    if _stored(spark, wh.path("feed")) is not None:
        return pipelines.read_numbered_feed(wh)
    return pipelines.store_numbered_feed(_normalize(spark.read.parquet(feed_path(source_dir))), wh)


def _numbered(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored feed with product ids, quotes neutralized."""
    return clean_feed(_numbered_raw(spark, source_dir))


def _build(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    wh = Warehouse(spark, job_root(spark, source_dir, "curated"))
    return wh.write(curated_table(catalog(_numbered(spark, source_dir), TABLES[table]), table), table)


# Curated tables -------------------------------------------------------------------------

def build_product_infos(spark, source_dir):
    """Product identity table: id, code, url, names and owner, trimmed; stored."""
    return _build(spark, source_dir, "product_infos")


def build_brands_infos(spark, source_dir):
    """Brand table: one row per product and kept brand tag, with the brand owner; stored."""
    return _build(spark, source_dir, "brands_infos")


def build_metadata_infos(spark, source_dir):
    """Contributor and timestamp table (datetimes stay text); stored."""
    return _build(spark, source_dir, "metadata_infos")


def build_nova_infos(spark, source_dir):
    """Processing-group table: nova group and the two food-group levels; stored."""
    return _build(spark, source_dir, "nova_infos")


def build_environmental_infos(spark, source_dir):
    """Environmental grade, score and carbon footprints; stored."""
    return _build(spark, source_dir, "environmental_infos")


def build_nutritional_infos(spark, source_dir):
    """Nutrition grade and score; stored."""
    return _build(spark, source_dir, "nutritional_infos")


def build_nutritional_values(spark, source_dir):
    """The 115 nutrition measures as numbers; stored."""
    return _build(spark, source_dir, "nutritional_values")


def build_categories(spark, source_dir):
    return _build(spark, source_dir, "categories")


def build_origins(spark, source_dir):
    return _build(spark, source_dir, "origins")


def build_labels(spark, source_dir):
    return _build(spark, source_dir, "labels")


def build_purchase_places(spark, source_dir):
    return _build(spark, source_dir, "purchase_places")


def build_ingredients(spark, source_dir):
    return _build(spark, source_dir, "ingredients")


def build_ingredients_anal(spark, source_dir):
    return _build(spark, source_dir, "ingredients_anal")


def build_packaging(spark, source_dir):
    return _build(spark, source_dir, "packaging")


def build_nutrient_tags(spark, source_dir):
    return _build(spark, source_dir, "nutrient_tags")


def build_allergens(spark, source_dir):
    return _build(spark, source_dir, "allergens")


def build_traces(spark, source_dir):
    return _build(spark, source_dir, "traces")


def build_additives(spark, source_dir):
    return _build(spark, source_dir, "additives")


def build_food_groups(spark, source_dir):
    return _build(spark, source_dir, "food_groups")


# Normalisation steps --------------------------------------------------------------------

def normalize_headers(spark, source_dir):
    """(position, raw_name, name) for every feed column; fails on colliding names."""
    raw = spark.read.parquet(feed_path(source_dir)).columns
    names = normalized_names(raw)
    rows = [(i + 1, r, n) for i, (r, n) in enumerate(zip(raw, names))]
    return spark.createDataFrame(rows, "position int, raw_name string, name string")


def assign_product_ids(spark, source_dir):
    """(id, code): ids 1..n in barcode order, NULL codes last; the numbered feed is stored."""
    return _numbered(spark, source_dir).select("id", "code")


def split_columns(spark, source_dir):
    """(id, column_name, value) for every product and column, NULLs kept."""
    return _split(_numbered(spark, source_dir))


def explode_tags(spark, source_dir, column: str = "additives_tags"):
    """(id, tag): distinct raw items of one list column per product."""
    return _explode_tags(_numbered(spark, source_dir), column)


def trim_punctuation(spark, source_dir):
    """(id, column_name, value) with every value trimmed."""
    return trim_all(_numbered(spark, source_dir))


def fill_blank_unknown(spark, source_dir):
    """Trimmed group and grade columns with blanks marked 'unknown'."""
    return _fill_unknown(_numbered(spark, source_dir))


def fill_blank_null_text(spark, source_dir):
    """Trimmed no_nutrition_data with blanks written as the text 'null'."""
    return _fill_null(_numbered(spark, source_dir))


def unparseable_measures(spark, source_dir):
    """(id, column_name, raw_value) for malformed numbers; written to a quarantine table."""
    wh = Warehouse(spark, job_root(spark, source_dir, "quarantine"))
    return wh.write(P.unparseable_measures(_numbered_raw(spark, source_dir)), "unparseable_measures")


def quarantine_implausible_products(spark, source_dir):
    """(id, rule) for products with impossible or contradictory nutrition values; written to a
    quarantine table, so that analyses can leave them out."""
    wh = Warehouse(spark, job_root(spark, source_dir, "quarantine"))
    values = curated_table(catalog(_numbered(spark, source_dir), TABLES["nutritional_values"]), "nutritional_values")
    return wh.write(P.implausible_products(values), "implausible_products")


# Profiles ------------------------------------------------------------------------------

def raw_value_counts(spark, source_dir):
    """(column_name, value, count) over all raw columns; stored as one long table."""
    wh = Warehouse(spark, job_root(spark, source_dir, "stats"))
    return wh.write(P.raw_value_counts(_feed(spark, source_dir)), "raw_value_counts")


def clean_value_counts(spark, source_dir):
    """(column_name, value, count) after splitting, deduplication, trimming and filling."""
    return P.clean_value_counts(_feed(spark, source_dir))


def multi_valued_ids(spark, source_dir):
    """(column_name, id, count) for products with several distinct items in a list column."""
    return P.multi_valued_ids(_numbered(spark, source_dir))


def duplicate_ids(spark, source_dir):
    """(table_name, id, count) for ids with several rows in a curated table."""
    tags = [list_column_of(t) for t in TAG_TABLES]
    return P.duplicate_ids(catalog(_numbered(spark, source_dir), tags))


def missing_counts(spark, source_dir):
    return P.missing_counts(_catalog(spark, source_dir, *P.MISSING_MEASURES))


def row_count(spark, source_dir):
    return P.row_count(_feed(spark, source_dir))


def preview_rows(spark, source_dir, table: str = "product_infos", n: int = 5):
    """Any n rows of a curated table (ids included)."""
    return P.preview_rows(curated_table(catalog(_numbered(spark, source_dir), TABLES[table]), table), n)


def distinct_grades(spark, source_dir):
    return P.distinct_grades(_catalog(spark, source_dir, "nutriscore_grade"))


def duplicate_codes(spark, source_dir):
    """Repeated codes, compared in the feed's original text."""
    return P.duplicate_codes(spark.read.parquet(feed_path(source_dir)))


def approx_distinct_values(spark, source_dir):
    return P.approx_distinct_values(_feed(spark, source_dir))


def cast_measures(spark, source_dir):
    """(id, column_name, value) for every numeric column, malformed text as NULL."""
    return P.cast_measures(_numbered_raw(spark, source_dir))


def read_raw_feed(spark, source_dir):
    """The feed parsed from its raw export lines; malformed exports fail."""
    return parse_feed_lines(spark.read.parquet(feed_path(source_dir, "feed_lines")))


def ragged_feed_lines(spark, source_dir):
    """Raw export lines with the wrong field count; written to a quarantine table."""
    lines = spark.read.parquet(feed_path(source_dir, "feed_lines"))
    wh = Warehouse(spark, job_root(spark, source_dir, "quarantine"))
    return wh.write(ragged_lines(lines), "ragged_feed_lines")


# Analyses ------------------------------------------------------------------------------

def top_additives(spark, source_dir):
    return A.top_additives(_catalog(spark, source_dir, "additives_tags", present=("additives_tags",)))


def top_ingredients(spark, source_dir):
    return A.top_ingredients(_catalog(spark, source_dir, "ingredients_tags", present=("ingredients_tags",)))


def top_origins(spark, source_dir):
    return A.top_origins(_catalog(spark, source_dir, "origins_tags", present=("origins_tags",)))


def category_macros(spark, source_dir):
    return A.category_macros(_catalog(spark, source_dir, "categories_tags", *A.MACRO_MEASURES,
                                         present=("categories_tags",)))


def approx_category_medians(spark, source_dir):
    return A.approx_category_medians(_catalog(spark, source_dir, "categories_tags", *A.MACRO_MEASURES,
                                                 present=("categories_tags",)))


def country_sugar_sample(spark, source_dir):
    return A.country_sugar_sample(_catalog(spark, source_dir, "countries_fr", "sugars_100g",
                                              present=("countries_fr",)))


def avg_sugar_by_country(spark, source_dir):
    return A.avg_sugar_by_country(_catalog(spark, source_dir, "countries_fr", "sugars_100g",
                                              present=("countries_fr", "sugars_100g")))


def added_sugar_by_category(spark, source_dir):
    return A.added_sugar_by_category(_catalog(spark, source_dir, "categories_tags", "added_sugars_100g",
                                                 present=("categories_tags", "added_sugars_100g")))


def low_sugar_brands(spark, source_dir):
    return A.low_sugar_brands(_catalog(spark, source_dir, "brands_tags", "sugars_100g",
                                          present=("brands_tags", "sugars_100g")))


def brand_scores(spark, source_dir, brands=None, top_brands: int = 3):
    """Products of chosen brands with grade and score. Without ``brands``, the feed's
    ``top_brands`` most frequent brand tags are chosen."""
    cat = _catalog(spark, source_dir, "brands_tags", "product_name", "nutriscore_grade", "nutriscore_score")
    if brands is None:
        brands = [r[0] for r in A.top_items(cat, "brands_tags", "brand", top_brands).collect()]
        if not brands:  # a feed without brands has no rows to show
            return A.brand_scores(cat.limit(0))
    return A.brand_scores(cat, brands)


def iron_rich_in_top_categories(spark, source_dir):
    return A.iron_rich_in_top_categories(
        _catalog(spark, source_dir, "categories_tags", "product_name", "iron_100g",
                 present=("categories_tags", "iron_100g")))


def top_environmental_score(spark, source_dir, k: int = 10):
    """Highest environmental scores; ties go to the smaller product id."""
    cat = catalog(_numbered(spark, source_dir),
                  ("product_name", "environmental_score_score", "carbon_footprint_100g"))
    return A.top_environmental_score(cat, k)


def meat_fish_carbon_ranking(spark, source_dir):
    return A.meat_fish_carbon_ranking(
        _catalog(spark, source_dir, "product_name", "carbon_footprint_from_meat_or_fish_100g",
                 present=("carbon_footprint_from_meat_or_fish_100g",)))


def env_grade_by_origin(spark, source_dir):
    return A.env_grade_by_origin(
        _catalog(spark, source_dir, "origins_tags", "product_name", "environmental_score_grade",
                 present=("origins_tags",)))


def origin_grade_counts(spark, source_dir):
    return A.origin_grade_counts(
        _catalog(spark, source_dir, "origins_tags", "product_name", "environmental_score_grade",
                 present=("origins_tags", "environmental_score_grade")))


def grade_distribution(spark, source_dir):
    return A.grade_distribution(_catalog(spark, source_dir, "nutriscore_grade", present=("nutriscore_grade",)))


def nutrient_correlation(spark, source_dir):
    return A.nutrient_correlation(_catalog(spark, source_dir, *A.CORRELATION_MEASURES,
                                             present=A.CORRELATION_MEASURES))


def recommend_alternatives(spark, source_dir, k: int = 3):
    """The k best-scored products of the same category for every product with a worse score."""
    columns = ("product_name", "nutriscore_score", "main_category")
    return A.recommend_alternatives(catalog(_numbered(spark, source_dir), columns), k)


def brand_spelling_variants(spark, source_dir, max_distance: int = 2, min_ratio: int = 10):
    """Rare brand spellings with the frequent spelling they are probably a variant of."""
    brands = _catalog(spark, source_dir, "brands_tags", present=("brands_tags",))
    spellings = (brands.select(F.explode(F.array_distinct("brands_tags")).alias("spelling"))
                 .groupBy("spelling").agg(F.count("*").alias("products")))
    return spelling_variants(spellings, max_distance, min_ratio)


def predict_missing_categories(spark, source_dir):
    """(id, product_name, predicted_category) for every product without a main category; stored, next to
    the accuracy on labelled products that were held out."""
    products = catalog(_numbered(spark, source_dir), ("product_name", "ingredients_tags", "main_category"))
    labelled = products.where("main_category != ''")
    wh = Warehouse(spark, job_root(spark, source_dir, "categories"))
    wh.write(held_out_accuracy(labelled), "accuracy")
    found = predict_categories(labelled, products.where("coalesce(main_category, '') = ''"))
    return wh.write(found.select("id", "product_name", "predicted_category"), "predictions")


def ingredient_associations(spark, source_dir, min_support: str = "0.01", min_confidence: str = "0.5"):
    """Ingredients that go together, with support, confidence and lift."""
    cat = _catalog(spark, source_dir, "ingredients_tags", present=("ingredients_tags",))
    return A.ingredient_associations(cat, min_support, min_confidence)


def grade_summary_by_country_and_category(spark, source_dir):
    """Products per nutrition grade for every country and category, with all subtotals."""
    columns = ("countries_fr", "categories_tags")
    return A.grade_summary(_catalog(spark, source_dir, *columns, "nutriscore_grade", present=columns))


def link_same_products(spark, source_dir):
    """Groups of catalogue entries that describe one product, also under different barcodes."""
    return same_products(catalog(_numbered(spark, source_dir), ("code", "product_name", "brands_tags")))


def build_product_history(spark, source_dir):
    """Every version of every product, stored with all feed columns; returns periods and changes."""
    feed, updates = (_normalize(spark.read.parquet(feed_path(source_dir, t))) for t in ("food_feed", "feed_updates"))
    history = Warehouse(spark, job_root(spark, source_dir, "history")).write(product_history(feed, updates), "product_history")
    return history.select("code", "version", "valid_from", "valid_to", "changed_columns")


DEFAULT_SEARCHES = ("chocolat noir", "pain complet bio", "crème fraîche")


def search_products(spark, source_dir, searches=DEFAULT_SEARCHES, k: int = 10):
    """The k products that best match each search text. The word index is stored once per version
    of the feed, so later searches do not read the feed."""
    index = Warehouse(spark, f"{job_root(spark, source_dir, 'search')}/{source_fingerprint(spark, feed_path(source_dir))}")
    if any(_stored(spark, index.path(t)) is None for t in INDEX_TABLES):
        build_index(_numbered_raw(spark, source_dir), index)
    return search(index, list(searches), k)


def contributor_sessions(spark, source_dir, gap: int = 1800):
    """Bouts of editing per contributor, from the feed and its delta exports."""
    feed, updates = (edits(spark.read.parquet(feed_path(source_dir, t))) for t in ("food_feed", "feed_updates"))
    return _sessions(feed.unionByName(updates).distinct(), gap)


# Grade model ---------------------------------------------------------------------------

def _features(spark, source_dir):
    return M.grade_features(catalog(_numbered(spark, source_dir),
                                    ("product_name", "nutriscore_grade", *M.FEATURES)))


def grade_features(spark, source_dir):
    return _features(spark, source_dir)


def split_labelled_rows(spark, source_dir):
    return M.split_labelled_rows(_features(spark, source_dir))


def impute_feature_means(spark, source_dir):
    return M.impute_feature_means(_features(spark, source_dir))


def train_validation_split(spark, source_dir):
    labelled = M.split_labelled_rows(_features(spark, source_dir)).where(F.col("role") == "labelled")
    return M.train_validation_split(labelled)


def _grade_run(spark, source_dir) -> tuple[M.GradeModelRun, str]:
    """Train the grade model for the current numbered feed, or load the model and the
    prepared rows kept by an earlier run on the same feed version."""
    version = source_fingerprint(spark, feed_path(source_dir))
    root = f"{job_root(spark, source_dir, 'grades')}/{version}"
    prepared = _stored(spark, f"{root}/prepared")
    if prepared is not None and _stored(spark, f"{root}/model/data") is not None:
        model = LogisticRegressionModel.load(f"{root}/model")
        return M.GradeModelRun(model, prepared, {}, -1), root
    run = M.train_grade_model(_features(spark, source_dir))
    run.model.write().overwrite().save(f"{root}/model")
    run.prepared.write.mode("overwrite").parquet(f"{root}/prepared")
    return M.GradeModelRun(run.model, spark.read.parquet(f"{root}/prepared"), run.means, run.n_train), root


def fit_grade_model(spark, source_dir):
    """(grade, term, coefficient) of the model fitted on the training split."""
    run, _ = _grade_run(spark, source_dir)
    return M.coefficient_table(run.model)


def _validation_predictions(run: M.GradeModelRun) -> DataFrame:
    valid = run.prepared.where(F.col("split") == "validation")
    return M.predict(run.model, valid)


def grade_classification_report(spark, source_dir):
    run, _ = _grade_run(spark, source_dir)
    return M.classification_report(_validation_predictions(run))


def predict_missing_grades(spark, source_dir):
    """Fit on the training split (or reuse the kept model), report validation metrics and
    store the report and the predictions; returns (id, product_name, predicted grade).
    Predictions already stored for the same feed version and model are returned as they are."""
    run, root = _grade_run(spark, source_dir)
    wh = Warehouse(spark, root)
    stored = _stored(spark, wh.path("predictions"))
    if stored is not None and _stored(spark, wh.path("validation_report")) is not None:
        return stored
    wh.write(M.classification_report(_validation_predictions(run)), "validation_report")
    todo = run.prepared.where(F.col("role") == "predict")
    preds = M.predict(run.model, todo).select("id", "product_name", "predicted_nutriscore_grade")
    return wh.write(preds, "predictions")


def predicted_grade_counts(spark, source_dir):
    return M.predicted_grade_counts(predict_missing_grades(spark, source_dir))


# Whole pipelines -----------------------------------------------------------------------

def import_feed(spark, source_dir):
    """Write the 19 curated tables and their CSV exports; returns their row counts."""
    return pipelines.import_feed(spark, _feed(spark, source_dir), job_root(spark, source_dir, "import"),
                                 _numbered(spark, source_dir))


def import_feed_files(spark, source_dir):
    lines = spark.read.parquet(feed_path(source_dir, "feed_lines"))
    return pipelines.import_feed_lines(spark, lines, job_root(spark, source_dir, "import_files"))


def apply_feed_updates(spark, source_dir):
    """The feed merged with its delta exports: the newest version of every updated code,
    other products unchanged; stored as the merged feed."""
    updates = read_feed(spark, feed_path(source_dir, "feed_updates"))
    wh = Warehouse(spark, job_root(spark, source_dir, "merged"))
    return wh.write(merge_updates(_feed(spark, source_dir), updates), "merged_feed")


def refresh_curated_tables(spark, source_dir):
    updates = read_feed(spark, feed_path(source_dir, "feed_updates"))
    return pipelines.refresh_curated_tables(spark, _feed(spark, source_dir), updates,
                                            job_root(spark, source_dir, "refresh"))


def explore_feed(spark, source_dir):
    """Profiles before and after cleaning, written and exported by stage."""
    return pipelines.explore_feed(spark, _feed(spark, source_dir), job_root(spark, source_dir, "explore"),
                                  _numbered(spark, source_dir))


def run_notebook_analyses(spark, source_dir):
    """Every notebook analysis over the imported tables, each written as a table."""
    return pipelines.run_notebook_analyses(spark, _feed(spark, source_dir),
                                           job_root(spark, source_dir, "notebook"), _numbered(spark, source_dir))


def export_curated_csv(spark, source_dir, table: str = "product_infos"):
    """Export one curated table as CSV in id order; returns (line_number, id) per line."""
    root = job_root(spark, source_dir, "export_csv")
    wh = Warehouse(spark, f"{root}/tables")
    stored = wh.write(curated_table(catalog(_numbered(spark, source_dir), TABLES[table]), table), table)
    return export_in_id_order(stored, f"{root}/export/{table}")


def daily_update_counts(spark, source_dir):
    """Daily change counts from the delta exports, read as a stream with saved progress. A
    replaced table starts anew."""
    source = feed_path(source_dir, "feed_updates")
    root = f"{job_root(spark, source_dir, 'daily_updates')}/{source_fingerprint(spark, source)}"
    return _daily_counts(spark, source, f"{root}/changes", f"{root}/progress")


def grade_change_alerts(spark, source_dir):
    """Products whose nutrition grade got worse, from the delta exports read as a stream with saved
    progress. Replaced tables start anew."""
    feed, updates = feed_path(source_dir), feed_path(source_dir, "feed_updates")
    version = f"{source_fingerprint(spark, feed)}-{source_fingerprint(spark, updates)}"
    root = f"{job_root(spark, source_dir, 'grade_alerts')}/{version}"
    return _grade_alerts(spark, feed, updates, f"{root}/versions", f"{root}/progress")
