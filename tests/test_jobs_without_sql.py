"""Jobs whose result SQL cannot state exactly, checked against brute force, round trips
or the rules they promise."""

import glob
import math
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from compare import duckdb_rows, normalized
from larder.functions.text import normalize_name
from larder.layout import GRADES, LIST_COLUMNS, TABLES
from larder.plans import jobs
from larder.plans.reference_sql import BUILD_TABLES, CATALOG_CTE, IMPORT_FEED, RAW_VALUE_COUNTS


@pytest.fixture(scope="module")
def src(data_dir):
    return f"{data_dir}/sf0.01"


def test_approx_medians_fall_within_the_rank_window(spark, src):
    got = {r["category"]: r for r in jobs.approx_category_medians(spark, src).collect()}
    sql = CATALOG_CTE + (
        " SELECT unnest(categories_tags) AS category, fat_100g, carbohydrates_100g, proteins_100g FROM cat")
    _, rows = duckdb_rows(sql, src)
    groups = {}
    for cat, *values in rows:
        groups.setdefault(cat, []).append(values)
    assert set(got) == set(groups)
    for cat, values in groups.items():
        for i, m in enumerate(("fat", "carbohydrates", "proteins")):
            vals = sorted(v[i] for v in values if v[i] is not None)
            est = got[cat][f"approx_median_{m}"]
            if not vals:
                assert est is None
                continue
            n = len(vals)
            window = max(1, math.floor(0.01 * n))
            middle = (n - 1) / 2
            ranks = [k for k, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - middle) for k in ranks) <= window + 0.5


def test_approx_distinct_within_five_percent_and_exact_when_small(spark, src):
    got = {r["column_name"]: r["approx_distinct"] for r in jobs.approx_distinct_values(spark, src).collect()}
    con = duckdb.connect()
    cols = pq.read_schema(f"{src}/food_feed.parquet").names
    exact = con.execute("SELECT " + ", ".join(
        f"count(DISTINCT replace(\"{c}\", '\"', '_'))" for c in cols)
        + f" FROM read_parquet('{src}/food_feed.parquet')").fetchone()
    assert set(got) == {normalize_name(c) for c in cols}
    for c, e in zip(cols, exact):
        a = got[normalize_name(c)]
        if e < 100:
            assert a == e, c
        else:
            assert abs(a - e) <= 0.05 * e, c


def test_country_sugar_sample_returns_distinct_real_pairs(spark, src):
    rows = jobs.country_sugar_sample(spark, src).collect()
    sql = CATALOG_CTE + (
        " SELECT unnest(countries_fr) AS countries_fr, sugars_100g FROM cat")
    _, pairs = duckdb_rows(sql, src)
    assert len(rows) == min(100, len(pairs))
    assert not (normalized(rows) - normalized(pairs))


def test_brand_scores_match_brute_force(spark, src):
    df = jobs.brand_scores(spark, src, brands=["les-delices-de-dorno", "zotin"])
    base = CATALOG_CTE
    _, expected = duckdb_rows(
        base + " SELECT * FROM (SELECT unnest(brands_tags) AS brand, product_name AS product, nutriscore_grade, "
        "nutriscore_score FROM cat) WHERE brand IN ('les-delices-de-dorno', 'zotin')", src)
    assert normalized(df.collect()) == normalized(expected) and expected


def test_preview_rows_are_rows_of_the_table(spark, src):
    rows = jobs.preview_rows(spark, src).collect()
    _, table = duckdb_rows(BUILD_TABLES["product_infos"], src)
    assert len(rows) == 5 and not (normalized(rows) - normalized(table))


def test_normalize_headers(spark, src):
    rows = jobs.normalize_headers(spark, src).collect()
    names = pq.read_schema(f"{src}/food_feed.parquet").names
    assert [(r["position"], r["raw_name"], r["name"]) for r in rows] == [
        (i + 1, n, normalize_name(n)) for i, n in enumerate(names)]


def test_import_from_lines_equals_brute_force_parse(spark, src):
    # The lines of the export at this scale are all well formed; build the expected feed in
    # DuckDB from the same lines and compare the table counts.
    got = {r["table_name"]: (r["row_count"], r["product_count"]) for r in jobs.import_feed_files(spark, src).collect()}
    con = duckdb.connect()
    lines = con.execute(f"SELECT line_number, line FROM read_parquet('{src}/feed_lines.parquet') "
                        "ORDER BY source_file, line_number").fetchall()
    header = [normalize_name(h) for h in lines[0][1].split("\t")]
    data = [[v if v != "" else None for v in line.split("\t")] for n, line in lines if n > 1]
    brands = [d[header.index("brands_tags")] for d in data]
    brand_rows = sum(len(set(b.replace('"', "_").split(","))) for b in brands if b)
    assert got["product_infos"] == (len(data), len(data))
    assert got["brands_infos"] == (brand_rows, sum(1 for b in brands if b))


def test_refresh_keeps_newest_versions(spark, src):
    got = {r["table_name"]: r["row_count"] for r in jobs.refresh_curated_tables(spark, src).collect()}
    con = duckdb.connect()
    n_feed, codes_feed = con.execute(
        f"SELECT count(*), count(DISTINCT code) FROM read_parquet('{src}/food_feed.parquet')").fetchone()
    touched, new_codes = con.execute(
        f"SELECT count(*) FILTER (WHERE code IN (SELECT code FROM read_parquet('{src}/feed_updates.parquet'))), "
        f"(SELECT count(DISTINCT code) FROM read_parquet('{src}/feed_updates.parquet')) "
        f"FROM read_parquet('{src}/food_feed.parquet')").fetchone()
    assert got["product_infos"] == n_feed - touched + new_codes
    assert set(got) == set(TABLES)


def test_explore_stat_rows_match_the_value_counts(spark, src):
    rows = {(r["stage"], r["subject"]): r["stat_rows"] for r in jobs.explore_feed(spark, src).collect()}
    _, raw = duckdb_rows(RAW_VALUE_COUNTS, src)
    per_column = Counter(r[0] for r in raw)
    assert {s for s, _ in rows} == {"raw", "clean", "multi", "duplicate"}
    assert sum(1 for s, _ in rows if s == "raw") == 193
    assert sum(1 for s, _ in rows if s == "multi") == len(LIST_COLUMNS)
    assert sum(1 for s, _ in rows if s == "duplicate") == 19
    for column, n in per_column.items():
        assert rows[("raw", column)] == n
    assert rows[("duplicate", "product_infos")] == 0


def test_notebook_analyses_count_their_own_results(spark, src):
    got = {r["analysis"]: r["result_rows"] for r in jobs.run_notebook_analyses(spark, src).collect()}
    assert len(got) == 18
    for name in ("top_additives", "category_macros", "nutrient_correlation", "grade_distribution", "row_count"):
        assert got[name] == getattr(jobs, name)(spark, src).count()
    assert got["preview_rows"] == 5 and got["country_sugar_sample"] == 100


def test_import_summary_matches_reference(spark, src):
    _, expected = duckdb_rows(IMPORT_FEED, src)
    assert normalized(jobs.import_feed(spark, src).collect()) == normalized(expected)


def test_export_lines_follow_ids(spark, src):
    rows = jobs.export_curated_csv(spark, src).orderBy("line_number").collect()
    assert [r["line_number"] for r in rows] == list(range(1, 2001))
    assert [r["id"] for r in rows] == list(range(1, 2001))


def test_predictions_cover_every_ungraded_product(spark, src):
    preds = jobs.predict_missing_grades(spark, src)
    counts = {r[0]: r[1] for r in jobs.predicted_grade_counts(spark, src).collect()}
    _, ungraded = duckdb_rows(CATALOG_CTE + " SELECT count(*) FROM cat WHERE nutriscore_grade IS NULL", src)
    assert preds.count() == ungraded[0][0] == sum(counts.values())
    assert set(counts) <= set(GRADES)
    report = {r["label"]: r for r in jobs.grade_classification_report(spark, src).collect()}
    majority = max(report[g]["support"] for g in GRADES) / report["accuracy"]["support"]
    assert report["accuracy"]["precision"] >= majority
    coef = jobs.fit_grade_model(spark, src).collect()
    assert len(coef) == 45 and all(math.isfinite(r["coefficient"]) for r in coef)


def test_feed_lines_with_ragged_rows_fail_the_import(spark, data_dir):
    src = f"{data_dir}/sf0.1"
    if not jobs.ragged_feed_lines(spark, src).count():
        pytest.skip("no ragged line at this scale")
    with pytest.raises(Exception):
        jobs.import_feed_files(spark, src)



def test_import_exports_are_in_id_order_with_headers(spark, src):
    jobs.import_feed(spark, src)
    root = jobs.job_root(spark, src, "import")
    for table in ("product_infos", "categories"):
        files = sorted(glob.glob(f"{root.removeprefix('file:')}/export/{table}/part-*.csv"))
        assert files
        ids = []
        for f in files:
            with open(f, encoding="utf-8") as fh:
                lines = fh.read().splitlines()
            assert lines[0].split(",") == ["id", *TABLES[table]]
            ids += [int(line.split(",", 1)[0]) for line in lines[1:]]
        assert ids == sorted(ids)
        if table == "product_infos":
            assert ids == list(range(1, len(ids) + 1))
