"""Nutritional and environmental analyses over the product catalog.

Each analysis takes the catalog (see :func:`larder.operators.normalize.catalog`): one row
per product with its curated columns, list columns as arrays of cleaned items. Joining two
curated tables on ``id`` is the same as reading two columns of one catalog row, and the
product table always has the id, so every analysis is a projection, an ``explode`` and an
aggregate: one scan, and a shuffle only where the aggregate needs one (with map-side
partial aggregation, which also absorbs hot keys such as one dominant category).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.layout import GRADES
from larder.session import checkpoint_root

# Default parameters of the analyses: origins and brands to compare.
DEFAULT_ORIGINS = ("en:france", "en:italy", "en:european-union")
DEFAULT_BRANDS = ("agropen", "9hylls", "7-fjell")
CORRELATION_MEASURES = ("fat_100g", "carbohydrates_100g", "proteins_100g", "fiber_100g",
                        "salt_100g", "sugars_100g", "energy_kcal_100g")
MACRO_MEASURES = ("fat_100g", "carbohydrates_100g", "proteins_100g")


def _stem(measure: str) -> str:
    return measure.removesuffix("_100g")


def top_items(cat: DataFrame, column: str, alias: str, k: int = 10) -> DataFrame:
    """The k most frequent items of a list column, ties at the cut to the smaller item.

    A product counts once per kept item (twice when an item repeats after trimming).
    Partial aggregation runs before the shuffle; the top k is taken per partition and merged.
    """
    return top_values(cat.select(F.explode(column).alias(alias)), alias, k)


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """The k most frequent values of a column with their counts, ties to the smaller value."""
    counts = df.groupBy(column).count()
    return counts.orderBy(F.desc("count"), F.asc(column)).limit(k)


def top_additives(cat: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent additives: additives_tags, count."""
    return top_items(cat, "additives_tags", "additives_tags", k)


def top_ingredients(cat: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent ingredients: ingredient, count."""
    return top_items(cat, "ingredients_tags", "ingredient", k)


def top_origins(cat: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent origins: origin, count."""
    return top_items(cat, "origins_tags", "origin", k)


def category_macros(cat: DataFrame) -> DataFrame:
    """Per category: mean and exact interpolated median of fat, carbohydrates and proteins.

    Each measure skips its own NULLs. The exact median keeps, per category, one count per
    distinct value, so its state is bounded by the distinct measure values, not the rows.
    """
    pairs = cat.select(F.explode("categories_tags").alias("category"), *MACRO_MEASURES)
    aggs = ([F.avg(m).alias(f"avg_{_stem(m)}") for m in MACRO_MEASURES]
            + [F.median(m).cast("double").alias(f"median_{_stem(m)}") for m in MACRO_MEASURES])
    return pairs.groupBy("category").agg(*aggs)


def approx_category_medians(cat: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: approximate medians of fat, carbohydrates and proteins.

    Mergeable quantile sketches (rank error about 1/accuracy of the count) keep the state of
    a very large category small and aggregate partially before the shuffle.
    """
    pairs = cat.select(F.explode("categories_tags").alias("category"), *MACRO_MEASURES)
    return pairs.groupBy("category").agg(*[
        F.percentile_approx(m, 0.5, accuracy).alias(f"approx_median_{_stem(m)}")
        for m in MACRO_MEASURES])


def country_sugar_sample(cat: DataFrame, n: int = 100) -> DataFrame:
    """Any n (country of sale, sugars) pairs, missing sugar included."""
    return cat.select(F.explode("countries_fr").alias("countries_fr"), "sugars_100g").limit(n)


def avg_sugar_by_country(cat: DataFrame) -> DataFrame:
    """Mean sugar per country of sale over products with a sugar value, highest first."""
    pairs = (cat.where(F.col("sugars_100g").isNotNull())
             .select(F.explode("countries_fr").alias("country"), "sugars_100g"))
    return (pairs.groupBy("country").agg(F.avg("sugars_100g").alias("avg_sugars"))
            .orderBy(F.desc("avg_sugars"), F.asc("country")))


def added_sugar_by_category(cat: DataFrame) -> DataFrame:
    """One row per (product, category) with the product's added sugar; no aggregation."""
    return (cat.where(F.col("added_sugars_100g").isNotNull())
            .select(F.explode("categories_tags").alias("category"),
                    F.col("added_sugars_100g").alias("added_sugars")))


def low_sugar_brands(cat: DataFrame, max_avg: float = 10, k: int = 20) -> DataFrame:
    """Brands whose mean sugar is at most ``max_avg``, top k by the mean rounded half up.

    The mean is taken in decimal arithmetic so that rounding halves up is exact. A brand with
    a value too large for that (1e19 or more) gets a floating-point mean.
    """
    pairs = (cat.where(F.col("sugars_100g").isNotNull())
             .select(F.explode("brands_tags").alias("brand"),
                     F.col("sugars_100g").alias("value"), F.col("sugars_100g").try_cast("decimal(28,9)").alias("sugars")))
    means = pairs.groupBy("brand").agg(
        F.avg("sugars").alias("mean"), F.when(F.count_if(F.col("sugars").isNull()) > 0, F.avg("value")).alias("rough"))
    return (means.where(F.coalesce(F.col("rough"), F.col("mean").cast("double")) <= F.lit(max_avg))
            .select("brand", F.coalesce(F.round("rough", 2), F.round("mean", 2).cast("double")).alias("avg_sugars"))
            .orderBy(F.desc("avg_sugars"), F.asc("brand")).limit(k))


def brand_scores(cat: DataFrame, brands=DEFAULT_BRANDS) -> DataFrame:
    """Products of the listed brands (exact slugs) with nutrition grade and score."""
    brands = list(brands)
    if not brands:
        raise ValueError("brands must name at least one brand")
    wanted = F.filter("brands_tags", lambda b: b.isin(brands))
    return cat.select(F.explode(wanted).alias("brand"), F.col("product_name").alias("product"),
                      "nutriscore_grade", "nutriscore_score")


def iron_rich_in_top_categories(cat: DataFrame, min_iron: float = 5, k: int = 10) -> DataFrame:
    """Iron-rich products (iron above ``min_iron``) within the k categories holding most of them.

    The top categories are at most k rows, so the semi-join broadcasts a bounded side.
    """
    pairs = (cat.where(F.col("iron_100g") > F.lit(min_iron))
             .select(F.explode("categories_tags").alias("category"), "product_name",
                     F.col("iron_100g").alias("iron_content")))
    top = top_values(pairs, "category", k)
    return (pairs.join(F.broadcast(top.select("category")), "category", "left_semi")
            .orderBy(F.asc("category"), F.desc_nulls_last("iron_content")))


def top_environmental_score(cat: DataFrame, k: int = 10, tie_break: list[Column] | None = None) -> DataFrame:
    """The k products with the highest environmental score, with their carbon footprint.

    Ties go to the product first in id order (``tie_break``, by default ``id``).
    """
    order = tie_break if tie_break is not None else [F.col("id").asc()]
    return (cat.where(F.col("environmental_score_score").isNotNull())
            .orderBy(F.desc("environmental_score_score"), *order).limit(k)
            .select("product_name", F.col("environmental_score_score").alias("environmental_score"),
                    F.col("carbon_footprint_100g").alias("carbon_footprint")))


def meat_fish_carbon_ranking(cat: DataFrame) -> DataFrame:
    """Every product with a meat or fish carbon footprint, highest first, in numeric order."""
    m = "carbon_footprint_from_meat_or_fish_100g"
    return cat.where(F.col(m).isNotNull()).select("product_name", m).orderBy(F.desc(m))


def env_grade_by_origin(cat: DataFrame, origins=DEFAULT_ORIGINS) -> DataFrame:
    """Products from the chosen origins with their environmental grade, by origin then grade
    (NULL grades last). Non-matching items are dropped before the explode."""
    origins = list(origins)
    wanted = F.filter("origins_tags", lambda o: o.isin(origins))
    return (cat.select(F.explode(wanted).alias("origin"), "product_name",
                       F.col("environmental_score_grade").alias("environmental_grade"))
            # The name only spreads a frequent origin and grade over several tasks.
            .orderBy(F.asc("origin"), F.asc_nulls_last("environmental_grade"), F.asc("product_name")))


def origin_grade_counts(cat: DataFrame, origins=DEFAULT_ORIGINS) -> DataFrame:
    """Counts per (origin, environmental grade) for the chosen origins; NULL grades skipped."""
    rows = env_grade_by_origin(cat, origins)
    return (rows.where(F.col("environmental_grade").isNotNull())
            .groupBy("origin", "environmental_grade").count())


def grade_distribution(cat: DataFrame) -> DataFrame:
    """Products per non-NULL nutrition grade value, 'unknown' and junk included, most first."""
    return (cat.where(F.col("nutriscore_grade").isNotNull())
            .groupBy("nutriscore_grade").count()
            .orderBy(F.desc("count"), F.asc("nutriscore_grade")))


def nutrient_correlation(cat: DataFrame, measures=CORRELATION_MEASURES) -> DataFrame:
    """Pearson correlation matrix, long form (col_a, col_b, corr), over complete rows.

    One aggregate pass computes every covariance and standard deviation. A constant
    measure or fewer than two rows gives NULL; the diagonal is exactly 1 otherwise.
    """
    measures = list(measures)
    rows = cat.select(*measures).dropna(subset=measures)
    aggs = [F.count("*").alias("n")]
    aggs += [F.stddev_samp(m).alias(f"sd{i}") for i, m in enumerate(measures)]
    # Rounding can leave a constant measure a tiny deviation, so its range decides.
    aggs += [(F.min(m) < F.max(m)).alias(f"varies{i}") for i, m in enumerate(measures)]
    aggs += [F.covar_samp(a, b).alias(f"cv{i}_{j}")
             for i, a in enumerate(measures) for j, b in enumerate(measures) if i < j]
    stats = rows.agg(*aggs)
    cells = []
    for i, a in enumerate(measures):
        for j, b in enumerate(measures):
            defined = (F.col("n") >= 2) & F.col(f"varies{i}") & F.col(f"varies{j}")
            if i == j:
                value = F.lit(1.0)
            else:
                lo, hi = min(i, j), max(i, j)
                value = F.try_divide(F.col(f"cv{lo}_{hi}"), F.col(f"sd{i}") * F.col(f"sd{j}"))
                value = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value))
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  F.when(defined, value).cast("double").alias("corr")))
    return stats.select(F.inline(F.array(*cells)))


def recommend_alternatives(cat: DataFrame, k: int = 3) -> DataFrame:
    """For every scored product the ``k`` best-scored products of its main category, if better.

    ``cat`` holds ``id``, ``product_name``, ``nutriscore_score`` (lower is better) and
    ``main_category``. Products with a better score than one's own come first in the category, so
    its ``k`` best are enough for all of its products and no products are paired.
    """
    scored = cat.where("nutriscore_score IS NOT NULL AND main_category != ''")
    best_first = Window.partitionBy("main_category").orderBy("nutriscore_score", "id")
    best = (scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .groupBy("main_category").agg(F.array_sort(F.collect_list(F.struct(
                "rank", F.col("id").alias("alternative_id"), F.col("product_name").alias("alternative_name"),
                F.col("nutriscore_score").alias("alternative_score")))).alias("best")))
    # Stored, so that Spark can split a category with very many products in the join.
    checkpoint_root(cat.sparkSession)
    return (scored.select("id", "main_category", "nutriscore_score").join(best.checkpoint(), "main_category")
            .selectExpr("id", "inline(filter(best, b -> b.alternative_score < nutriscore_score))")
            .select("id", "rank", "alternative_id", "alternative_name", "alternative_score"))


def ingredient_associations(cat: DataFrame, min_support: str = "0.01", min_confidence: str = "0.5") -> DataFrame:
    """Ordered pairs of ingredients that occur together: products with both, their share of all
    products with ingredients (support), their share of those with ``ingredient`` (confidence), and
    how many times that exceeds the share of ``other`` among all (lift).

    A pair is at most as frequent as its ingredients, so only ingredients that reach
    ``min_support`` (decimal text, compared exactly) are paired. There can be no more of these than
    the mean number of ingredients divided by ``min_support``, which bounds what is broadcast.
    """
    lists = cat.select(F.array_remove(F.array_distinct("ingredients_tags"), "").alias("items")).where("size(items) > 0")
    n = lists.count()
    counts = (lists.select(F.explode("items").alias("ingredient")).groupBy("ingredient").agg(F.count("*").alias("own"))
              .where(f"own >= {min_support} * {n}"))
    checkpoint_root(cat.sparkSession)
    frequent = counts.checkpoint()
    others = frequent.select(F.col("ingredient").alias("other"), F.col("own").alias("others"))
    pairs = (lists.select(F.explode("items").alias("ingredient"), "items").join(F.broadcast(frequent), "ingredient")
             .select("ingredient", "own", F.explode(F.expr("filter(items, i -> i > ingredient)")).alias("other"))
             .join(F.broadcast(others), "other")
             .groupBy("ingredient", "other", "own", "others").agg(F.count("*").alias("products"))
             .where(f"products >= {min_support} * {n}"))
    both_ways = pairs.selectExpr("""inline(array(
        named_struct('ingredient', ingredient, 'other', other, 'own', own, 'others', others, 'products', products),
        named_struct('ingredient', other, 'other', ingredient, 'own', others, 'others', own, 'products', products)))""")
    return both_ways.where(f"products >= {min_confidence} * own").selectExpr(
        "ingredient", "other", "products", f"products / {max(n, 1)}D AS support", "products / own AS confidence",
        f"CAST(products AS DOUBLE) * {max(n, 1)} / (CAST(own AS DOUBLE) * others) AS lift")


def grade_summary(cat: DataFrame) -> DataFrame:
    """Products per nutrition grade for each pair of country of sale and category, for each country,
    for each category and in all; NULL stands for all countries or categories.

    A product counts once in each of its rows. It is repeated for its countries, its categories and
    for the totals within the scan, and counts are combined before the shuffle.
    """
    both = cat.where("size(countries_fr) > 0 AND size(categories_tags) > 0")
    rows = (both.select("nutriscore_grade", F.explode(F.expr("array_append(array_distinct(countries_fr), NULL)")).alias("country"),
                        "categories_tags")
            .select("nutriscore_grade", "country",
                    F.explode(F.expr("array_append(array_distinct(categories_tags), NULL)")).alias("category"), F.lit(1).alias("n")))
    # The total is there even if no product counts.
    total = cat.sparkSession.createDataFrame([(None, None, None, 0)], rows.schema)
    return rows.unionByName(total).groupBy("country", "category").agg(
        F.sum("n").cast("long").alias("products"),
        *[F.count_if((F.col("nutriscore_grade") == g) & (F.col("n") == 1)).alias(f"grade_{g}") for g in GRADES])
