"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from compare import diff, duckdb_rows
from larder.plans import jobs
from larder.plans.reference_sql import REFERENCE_SQL

# Jobs whose cleaning rules meet the most dirt; they also run on the table copy holding
# NULLs, repeated rows and repeated keys.
ODD_CHECKED = ["build_categories", "build_brands_infos", "build_nutritional_infos", "assign_product_ids",
               "apply_feed_updates",
               "top_additives", "category_macros", "low_sugar_brands", "duplicate_codes",
               "clean_value_counts", "unparseable_measures", "daily_update_counts", "ragged_feed_lines",
               "recommend_alternatives", "ingredient_associations", "grade_summary_by_country_and_category",
               "build_product_history", "contributor_sessions"]


def _check(spark, name, source_dir):
    cols, expected = duckdb_rows(REFERENCE_SQL[name], source_dir)
    df = getattr(jobs, name)(spark, source_dir)
    assert df.columns == cols
    problem = diff(df.collect(), expected)
    assert not problem, problem


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_at_small_scale(spark, data_dir, name):
    _check(spark, name, f"{data_dir}/sf0.001")


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_matches_reference_on_odd_rows(spark, data_dir, name):
    _check(spark, name, f"{data_dir}/odd")
