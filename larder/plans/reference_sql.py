"""Reference SQL for the jobs, in DuckDB's dialect, over views named like the input tables
(``food_feed``, ``feed_updates``, ``feed_lines``).

Each constant states, independently of the Spark plans, what one job returns; the test
suite runs both and compares the results. The cleaning rules are spelled out once as SQL
fragments and composed into each statement.
"""

from __future__ import annotations

from larder.layout import (FEED_COLUMNS, GRADES, LIST_COLUMNS, NULL_TEXT_COLUMNS,
                           NUMERIC_COLUMNS, TABLES, UNKNOWN_COLUMNS)

_CHARS = "' -;\\*?.()~[]{}'"
_NUMBER = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def _trim(x: str) -> str:
    return f"trim({x}, {_CHARS})"


def _num(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, {_NUMBER}) THEN CAST({x} AS DOUBLE) END"


def _raw_items(x: str) -> str:
    return f"list_distinct(CASE WHEN {x} IS NULL OR {x} = '' THEN []::VARCHAR[] ELSE string_split({x}, ',') END)"


def _items(x: str) -> str:
    return f"list_transform({_raw_items(x)}, lambda i: {_trim('i')})"


def _scalar(c: str) -> str:
    if c in UNKNOWN_COLUMNS:
        return f"CASE WHEN {_trim(c)} = '' THEN 'unknown' ELSE {_trim(c)} END"
    if c in NULL_TEXT_COLUMNS:
        return f"CASE WHEN {_trim(c)} = '' THEN 'null' ELSE {_trim(c)} END"
    return _trim(c)


def _clean(c: str) -> str:
    if c in LIST_COLUMNS:
        return _items(c)
    if c in NUMERIC_COLUMNS:
        return _num(c)
    return _scalar(c)


_QUOTED = ", ".join(f"replace({c}, '\"', '_') AS {c}" for c in FEED_COLUMNS)
_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in FEED_COLUMNS)
_CURATED = list(dict.fromkeys(c for cols in TABLES.values() for c in cols))

# The feed with quotes neutralized and ids 1..n in feed order (q), and the catalog (cat):
# one row per product with curated columns, lists as arrays of cleaned items.
CATALOG_CTE = (f"WITH q AS (SELECT {_QUOTED} FROM food_feed), "
         f"k AS (SELECT row_number() OVER (ORDER BY {_ORDER}) AS id, * FROM q), "
         f"cat AS (SELECT id, {', '.join(f'{_clean(c)} AS {c}' for c in _CURATED)} FROM k)")


def _table(name: str) -> str:
    cols = TABLES[name]
    sel = ", ".join(f"unnest({c}) AS {c}" if c in LIST_COLUMNS else c for c in cols)
    return f"{CATALOG_CTE} SELECT id, {sel} FROM cat"


def _top(column: str, alias: str, k: int = 10) -> str:
    return (f"{CATALOG_CTE} SELECT {alias}, CAST(count(*) AS BIGINT) AS count FROM "
            f"(SELECT unnest({column}) AS {alias} FROM cat) GROUP BY {alias} "
            f"ORDER BY count DESC, {alias} ASC LIMIT {k}")


BUILD_TABLES = {name: _table(name) for name in TABLES}

TOP_ADDITIVES = _top("additives_tags", "additives_tags")
TOP_INGREDIENTS = _top("ingredients_tags", "ingredient")
TOP_ORIGINS = _top("origins_tags", "origin")

CATEGORY_MACROS = (
    f"{CATALOG_CTE} SELECT category, avg(fat_100g) AS avg_fat, avg(carbohydrates_100g) AS avg_carbohydrates, "
    "avg(proteins_100g) AS avg_proteins, median(fat_100g) AS median_fat, "
    "median(carbohydrates_100g) AS median_carbohydrates, median(proteins_100g) AS median_proteins "
    "FROM (SELECT unnest(categories_tags) AS category, fat_100g, carbohydrates_100g, proteins_100g FROM cat) "
    "GROUP BY category")

AVG_SUGAR_BY_COUNTRY = (
    f"{CATALOG_CTE} SELECT country, avg(sugars_100g) AS avg_sugars FROM "
    "(SELECT unnest(countries_fr) AS country, sugars_100g FROM cat WHERE sugars_100g IS NOT NULL) "
    "GROUP BY country ORDER BY avg_sugars DESC, country")

ADDED_SUGAR_BY_CATEGORY = (
    f"{CATALOG_CTE} SELECT unnest(categories_tags) AS category, added_sugars_100g AS added_sugars "
    "FROM cat WHERE added_sugars_100g IS NOT NULL")

LOW_SUGAR_BRANDS = (
    f"{CATALOG_CTE} SELECT brand, CAST(round(avg(CAST(sugars_100g AS DECIMAL(28, 9))), 2) AS DOUBLE) AS avg_sugars "
    "FROM (SELECT unnest(brands_tags) AS brand, sugars_100g FROM cat WHERE sugars_100g IS NOT NULL) "
    "GROUP BY brand HAVING avg(CAST(sugars_100g AS DECIMAL(28, 9))) <= 10 "
    "ORDER BY avg_sugars DESC, brand LIMIT 20")

IRON_RICH_IN_TOP_CATEGORIES = (
    f"{CATALOG_CTE}, pairs AS (SELECT unnest(categories_tags) AS category, product_name, iron_100g AS iron_content "
    "FROM cat WHERE iron_100g > 5), "
    "top AS (SELECT category FROM pairs GROUP BY category ORDER BY count(*) DESC, category LIMIT 10) "
    "SELECT category, product_name, iron_content FROM pairs WHERE category IN (SELECT category FROM top) "
    "ORDER BY category, iron_content DESC")

TOP_ENVIRONMENTAL_SCORE = (
    f"{CATALOG_CTE} SELECT product_name, environmental_score_score AS environmental_score, "
    "carbon_footprint_100g AS carbon_footprint FROM cat WHERE environmental_score_score IS NOT NULL "
    "ORDER BY environmental_score_score DESC, id LIMIT 10")

MEAT_FISH_CARBON_RANKING = (
    f"{CATALOG_CTE} SELECT product_name, carbon_footprint_from_meat_or_fish_100g FROM cat "
    "WHERE carbon_footprint_from_meat_or_fish_100g IS NOT NULL "
    "ORDER BY carbon_footprint_from_meat_or_fish_100g DESC")

_ORIGIN_ROWS = ("SELECT unnest(origins_tags) AS origin, product_name, "
                "environmental_score_grade AS environmental_grade FROM cat")
ENV_GRADE_BY_ORIGIN = (
    f"{CATALOG_CTE} SELECT * FROM ({_ORIGIN_ROWS}) WHERE origin IN ('en:france', 'en:italy', 'en:european-union') "
    "ORDER BY origin, environmental_grade NULLS LAST")

ORIGIN_GRADE_COUNTS = (
    f"{CATALOG_CTE} SELECT origin, environmental_grade, CAST(count(*) AS BIGINT) AS count FROM ({_ORIGIN_ROWS}) "
    "WHERE origin IN ('en:france', 'en:italy', 'en:european-union') AND environmental_grade IS NOT NULL "
    "GROUP BY origin, environmental_grade")

GRADE_DISTRIBUTION = (
    f"{CATALOG_CTE} SELECT nutriscore_grade, CAST(count(*) AS BIGINT) AS count FROM cat "
    "WHERE nutriscore_grade IS NOT NULL GROUP BY nutriscore_grade ORDER BY count DESC, nutriscore_grade")

_CORR = ("fat_100g", "carbohydrates_100g", "proteins_100g", "fiber_100g", "salt_100g", "sugars_100g",
         "energy_kcal_100g")
NUTRIENT_CORRELATION = (
    f"{CATALOG_CTE}, rows AS (SELECT * FROM cat WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _CORR)}) "
    + " UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
        + (f"CASE WHEN count(*) >= 2 AND stddev_samp({a}) > 0 THEN CAST(1.0 AS DOUBLE) END AS corr FROM rows" if a == b else
           f"CASE WHEN count(*) >= 2 AND stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 "
           f"THEN corr({a}, {b}) END AS corr FROM rows")
        for a in _CORR for b in _CORR))

MISSING_COUNTS = (
    f"{CATALOG_CTE} SELECT CAST(count(*) AS BIGINT) AS total_rows, "
    "CAST(count(*) FILTER (WHERE proteins_100g IS NULL) AS BIGINT) AS missing_proteins, "
    "CAST(count(*) FILTER (WHERE sugars_100g IS NULL) AS BIGINT) AS missing_sugars, "
    "CAST(count(*) FILTER (WHERE carbohydrates_100g IS NULL) AS BIGINT) AS missing_carbohydrates, "
    "CAST(count(*) FILTER (WHERE energy_kcal_100g IS NULL) AS BIGINT) AS missing_energy_kcal FROM cat")

ROW_COUNT = "SELECT CAST(count(*) AS BIGINT) AS rows FROM food_feed"

DISTINCT_GRADES = (
    f"{CATALOG_CTE} SELECT DISTINCT nutriscore_grade, "
    f"coalesce(nutriscore_grade IN ({', '.join(repr(g) for g in GRADES)}), false) AS is_label FROM cat")

DUPLICATE_CODES = (
    "WITH q AS (SELECT " + _QUOTED + " FROM food_feed WHERE code IS NOT NULL), "
    "v AS (SELECT *, count(*) AS n FROM q GROUP BY ALL) "
    "SELECT code, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_versions "
    "FROM v GROUP BY code HAVING sum(n) > 1")

ASSIGN_PRODUCT_IDS = f"{CATALOG_CTE} SELECT id, code FROM k"

SPLIT_COLUMNS = (
    f"{CATALOG_CTE} SELECT id, column_name, value FROM k UNPIVOT INCLUDE NULLS "
    f"(value FOR column_name IN ({', '.join(FEED_COLUMNS)}))")

TRIM_PUNCTUATION = (
    f"{CATALOG_CTE} SELECT id, column_name, {_trim('value')} AS value FROM k UNPIVOT INCLUDE NULLS "
    f"(value FOR column_name IN ({', '.join(FEED_COLUMNS)}))")

EXPLODE_TAGS = f"{CATALOG_CTE} SELECT id, unnest({_raw_items('additives_tags')}) AS tag FROM k"

FILL_BLANK_UNKNOWN = f"{CATALOG_CTE} SELECT id, {', '.join(f'{_scalar(c)} AS {c}' for c in UNKNOWN_COLUMNS)} FROM k"

FILL_BLANK_NULL_TEXT = f"{CATALOG_CTE} SELECT id, {_scalar('no_nutrition_data')} AS no_nutrition_data FROM k"

UNPARSEABLE_MEASURES = (
    f"{CATALOG_CTE} SELECT id, column_name, raw_value FROM (UNPIVOT (SELECT id, {', '.join(NUMERIC_COLUMNS)} FROM k) "
    f"ON {', '.join(NUMERIC_COLUMNS)} INTO NAME column_name VALUE raw_value) "
    f"WHERE NOT regexp_full_match(raw_value, {_NUMBER})")

RAW_VALUE_COUNTS = (
    f"WITH q AS (SELECT {_QUOTED} FROM food_feed) SELECT column_name, value, CAST(count(*) AS BIGINT) AS count "
    f"FROM q UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(FEED_COLUMNS)})) "
    "GROUP BY column_name, value")

CLEAN_VALUE_COUNTS = (
    f"WITH q AS (SELECT {_QUOTED} FROM food_feed), "
    "c AS (SELECT " + ", ".join(
        f"{_items(c)} AS {c}" if c in LIST_COLUMNS else f"[{_scalar(c)}] AS {c}" for c in FEED_COLUMNS)
    + " FROM q) "
    f"SELECT column_name, value, CAST(count(*) AS BIGINT) AS count FROM "
    f"(SELECT column_name, unnest(vals) AS value FROM (UNPIVOT c ON {', '.join(FEED_COLUMNS)} "
    "INTO NAME column_name VALUE vals)) GROUP BY column_name, value")

_LISTS_IN_FEED = [c for c in FEED_COLUMNS if c in LIST_COLUMNS]
MULTI_VALUED_IDS = (
    f"{CATALOG_CTE}, s AS (SELECT id, " + ", ".join(f"len({_raw_items(c)}) AS {c}" for c in _LISTS_IN_FEED)
    + " FROM k) "
    f"SELECT column_name, id, CAST(n AS BIGINT) AS count FROM (UNPIVOT s ON {', '.join(_LISTS_IN_FEED)} "
    "INTO NAME column_name VALUE n) WHERE n > 1")

DUPLICATE_IDS = (
    f"{CATALOG_CTE} " + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, id, CAST(count(*) AS BIGINT) AS count FROM "
        f"(SELECT id, unnest({next(c for c in cols if c in LIST_COLUMNS)}) FROM cat) GROUP BY id HAVING count(*) > 1"
        for t, cols in TABLES.items() if any(c in LIST_COLUMNS for c in cols)))

_FEATURES = ("proteins_100g", "sugars_100g", "carbohydrates_100g", "energy_kcal_100g", "fat_100g",
             "fiber_100g", "saturated_fat_100g", "salt_100g")
GRADE_FEATURES = f"{CATALOG_CTE} SELECT id, product_name, nutriscore_grade, {', '.join(_FEATURES)} FROM cat"

_ROLE = ("CASE WHEN nutriscore_grade IN ('a', 'b', 'c', 'd', 'e') THEN 'labelled' "
         "WHEN nutriscore_grade IS NULL THEN 'predict' END")
SPLIT_LABELLED_ROWS = (
    f"{CATALOG_CTE} SELECT id, nutriscore_grade, {_ROLE} AS role FROM cat "
    "WHERE nutriscore_grade IS NULL OR nutriscore_grade IN ('a', 'b', 'c', 'd', 'e')")

IMPUTE_FEATURE_MEANS = (
    f"{CATALOG_CTE}, m AS (SELECT {', '.join(f'avg({c}) AS {c}' for c in _FEATURES)} FROM cat "
    "WHERE nutriscore_grade IN ('a', 'b', 'c', 'd', 'e')) "
    f"SELECT id, {_ROLE} AS role, {', '.join(f'coalesce(cat.{c}, m.{c}) AS {c}' for c in _FEATURES)} "
    "FROM cat, m WHERE nutriscore_grade IS NULL OR nutriscore_grade IN ('a', 'b', 'c', 'd', 'e')")

TRAIN_VALIDATION_SPLIT = (
    f"{CATALOG_CTE} SELECT id, CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT) "
    "/ 4294967296.0 < 0.2 THEN 'validation' ELSE 'train' END AS split FROM cat "
    "WHERE nutriscore_grade IN ('a', 'b', 'c', 'd', 'e')")

RAGGED_FEED_LINES = (
    "WITH l AS (SELECT DISTINCT source_file, line_number, line, "
    "CAST(len(string_split(line, chr(9))) AS INTEGER) AS field_count FROM feed_lines), "
    "h AS (SELECT source_file, field_count AS expected_count FROM l WHERE line_number = 1) "
    "SELECT l.source_file, l.line_number, l.field_count, h.expected_count, l.line FROM l JOIN h USING (source_file) "
    "WHERE l.line_number > 1 AND l.field_count <> h.expected_count")

_SUMMARY_PARTS = []
for _t, _cols in TABLES.items():
    _tag = next((c for c in _cols if c in LIST_COLUMNS), None)
    if _tag is None:
        _SUMMARY_PARTS.append(f"SELECT '{_t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
                              f"CAST(count(DISTINCT id) AS BIGINT) AS product_count FROM cat")
    else:
        _SUMMARY_PARTS.append(f"SELECT '{_t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
                              f"CAST(count(DISTINCT id) AS BIGINT) AS product_count FROM "
                              f"(SELECT id, unnest({_tag}) FROM cat)")
IMPORT_FEED = f"{CATALOG_CTE} " + " UNION ALL ".join(_SUMMARY_PARTS)

DAILY_UPDATE_COUNTS = (
    "WITH c AS (SELECT DISTINCT code, CAST(last_modified_t AS BIGINT) AS t FROM feed_updates "
    "WHERE regexp_full_match(last_modified_t, '-?[0-9]+') AND code IS NOT NULL) "
    "SELECT CAST(to_timestamp(t) AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS changes, "
    "CAST(count(DISTINCT code) AS BIGINT) AS products FROM c GROUP BY day")

_UPDATES_QUOTED = ", ".join(f"replace({c}, '\"', '_') AS {c}" for c in FEED_COLUMNS)
_VERSION = ("CASE WHEN regexp_full_match(last_modified_t, '-?[0-9]+') THEN TRY_CAST(last_modified_t AS BIGINT) "
            "END")
APPLY_FEED_UPDATES = (
    f"WITH f AS (SELECT {_QUOTED} FROM food_feed), "
    f"u AS (SELECT {_UPDATES_QUOTED}, replace(delta_file, '\"', '_') AS delta_file FROM feed_updates), "
    "codes AS (SELECT DISTINCT code FROM u), "
    f"v AS (SELECT *, 0 AS src, '' AS file, {_VERSION} AS t FROM f WHERE code IN (SELECT code FROM codes) "
    f"UNION ALL SELECT * EXCLUDE (delta_file), 1 AS src, coalesce(delta_file, '') AS file, {_VERSION} AS t FROM u), "
    "newest AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY code "
    "ORDER BY coalesce(t, -4611686018427387904) DESC, src DESC, file DESC) = 1) "
    f"SELECT {', '.join(FEED_COLUMNS)} FROM f WHERE code IS NULL OR code NOT IN (SELECT code FROM codes) "
    f"UNION ALL SELECT {', '.join(FEED_COLUMNS)} FROM newest")

# Every statement above, by the job it checks.
# The k best of each category, compared with every product of it.
RECOMMEND_ALTERNATIVES = (
    f"{CATALOG_CTE}, s AS (SELECT k.id, {_trim('k.product_name')} AS name, {_num('k.nutriscore_score')} AS score, "
    f"{_trim('k.main_category')} AS category FROM k), "
    "p AS (SELECT a.id, b.id AS alternative_id, b.name AS alternative_name, b.score AS alternative_score, "
    "row_number() OVER (PARTITION BY a.id ORDER BY b.score, b.id) AS rank "
    "FROM s a JOIN s b ON a.category = b.category AND a.category != '' AND b.score < a.score) "
    "SELECT id, CAST(rank AS INTEGER) AS rank, alternative_id, alternative_name, alternative_score FROM p WHERE rank <= 3")

INGREDIENT_ASSOCIATIONS = (
    f"{CATALOG_CTE}, i AS (SELECT DISTINCT id, item FROM (SELECT id, unnest(ingredients_tags) AS item FROM cat) WHERE item != ''), "
    "n AS (SELECT count(DISTINCT id) AS n FROM i), c AS (SELECT item, count(*) AS c FROM i GROUP BY item), "
    "p AS (SELECT a.item AS ingredient, b.item AS other, count(*) AS products FROM i a JOIN i b "
    "ON a.id = b.id AND a.item != b.item GROUP BY ALL) "
    "SELECT ingredient, other, products, products / n AS support, products / x.c AS confidence, "
    "(products / x.c) / (y.c / n) AS lift FROM p, n, c x, c y WHERE x.item = ingredient AND y.item = other "
    "AND products * 100 >= n AND products * 2 >= x.c")

GRADE_SUMMARY = (
    f"{CATALOG_CTE}, r AS (SELECT DISTINCT id, country, category, nutriscore_grade AS g FROM (SELECT id, nutriscore_grade, country, "
    "unnest(categories_tags) AS category FROM (SELECT *, unnest(countries_fr) AS country FROM cat))) "
    "SELECT country, category, count(DISTINCT id) AS products, "
    + ", ".join(f"count(DISTINCT CASE WHEN g = '{g}' THEN id END) AS grade_{g}" for g in GRADES)
    + " FROM r GROUP BY CUBE (country, category)")

_VERSION_TIME = "CASE WHEN regexp_full_match(last_modified_t, '-?[0-9]+') THEN TRY_CAST(last_modified_t AS BIGINT) END"
_FEED = ", ".join(FEED_COLUMNS)
BUILD_PRODUCT_HISTORY = (
    f"WITH b AS (SELECT 1 AS source, {_FEED} FROM food_feed UNION ALL SELECT 0, {_FEED} FROM feed_updates), "
    f"t AS (SELECT *, {_VERSION_TIME} AS valid_from FROM b), "
    f"v AS (SELECT * FROM t WHERE code IS NOT NULL AND valid_from IS NOT NULL QUALIFY row_number() OVER "
    f"(PARTITION BY code, valid_from ORDER BY source, {_ORDER}) = 1), "
    f"h AS (SELECT code, valid_from, row_number() OVER w AS version, lead(valid_from) OVER w AS valid_to, "
    + ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END AS {c}_" for c in FEED_COLUMNS)
    + " FROM v WINDOW w AS (PARTITION BY code ORDER BY valid_from)) "
    "SELECT code, version, valid_from, valid_to, CASE WHEN version = 1 THEN [] ELSE list_filter(["
    + ", ".join(f"{c}_" for c in FEED_COLUMNS) + "], lambda x: x IS NOT NULL) END AS changed_columns FROM h")

_TIMES = " UNION ".join(
    f"SELECT {who} AS contributor, code, CASE WHEN regexp_full_match({at}, '-?[0-9]+') THEN TRY_CAST({at} AS BIGINT) END AS t FROM {table}"
    for table in ("food_feed", "feed_updates") for who, at in (("creator", "created_t"), ("last_modified_by", "last_modified_t")))
CONTRIBUTOR_SESSIONS = (
    f"WITH e AS (SELECT * FROM ({_TIMES}) WHERE contributor IS NOT NULL AND t IS NOT NULL), "
    "f AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY contributor ORDER BY t) < 1800 THEN 0 ELSE 1 END AS new FROM e), "
    "s AS (SELECT *, sum(new) OVER (PARTITION BY contributor ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM f) "
    "SELECT contributor, min(t) AS started_at, max(t) AS ended_at, count(*) AS edits, count(DISTINCT code) AS products "
    "FROM s GROUP BY contributor, session")

REFERENCE_SQL = {
    **{f"build_{name}": sql for name, sql in BUILD_TABLES.items()},
    "top_additives": TOP_ADDITIVES,
    "top_ingredients": TOP_INGREDIENTS,
    "top_origins": TOP_ORIGINS,
    "category_macros": CATEGORY_MACROS,
    "avg_sugar_by_country": AVG_SUGAR_BY_COUNTRY,
    "added_sugar_by_category": ADDED_SUGAR_BY_CATEGORY,
    "low_sugar_brands": LOW_SUGAR_BRANDS,
    "iron_rich_in_top_categories": IRON_RICH_IN_TOP_CATEGORIES,
    "top_environmental_score": TOP_ENVIRONMENTAL_SCORE,
    "meat_fish_carbon_ranking": MEAT_FISH_CARBON_RANKING,
    "env_grade_by_origin": ENV_GRADE_BY_ORIGIN,
    "origin_grade_counts": ORIGIN_GRADE_COUNTS,
    "grade_distribution": GRADE_DISTRIBUTION,
    "nutrient_correlation": NUTRIENT_CORRELATION,
    "missing_counts": MISSING_COUNTS,
    "row_count": ROW_COUNT,
    "distinct_grades": DISTINCT_GRADES,
    "duplicate_codes": DUPLICATE_CODES,
    "assign_product_ids": ASSIGN_PRODUCT_IDS,
    "split_columns": SPLIT_COLUMNS,
    "trim_punctuation": TRIM_PUNCTUATION,
    "explode_tags": EXPLODE_TAGS,
    "fill_blank_unknown": FILL_BLANK_UNKNOWN,
    "fill_blank_null_text": FILL_BLANK_NULL_TEXT,
    "unparseable_measures": UNPARSEABLE_MEASURES,
    "raw_value_counts": RAW_VALUE_COUNTS,
    "clean_value_counts": CLEAN_VALUE_COUNTS,
    "multi_valued_ids": MULTI_VALUED_IDS,
    "duplicate_ids": DUPLICATE_IDS,
    "grade_features": GRADE_FEATURES,
    "split_labelled_rows": SPLIT_LABELLED_ROWS,
    "impute_feature_means": IMPUTE_FEATURE_MEANS,
    "train_validation_split": TRAIN_VALIDATION_SPLIT,
    "ragged_feed_lines": RAGGED_FEED_LINES,
    "import_feed": IMPORT_FEED,
    "daily_update_counts": DAILY_UPDATE_COUNTS,
    "apply_feed_updates": APPLY_FEED_UPDATES,
    "recommend_alternatives": RECOMMEND_ALTERNATIVES,
    "ingredient_associations": INGREDIENT_ASSOCIATIONS,
    "grade_summary_by_country_and_category": GRADE_SUMMARY,
    "build_product_history": BUILD_PRODUCT_HISTORY,
    "contributor_sessions": CONTRIBUTOR_SESSIONS,
}
