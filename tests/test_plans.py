"""Physical plans: no Python functions, no joins in the analyses, no single-task numbering,
and filters and column selection reach the scan."""

from larder.operators import analytics as A
from larder.operators.normalize import assign_product_ids, catalog
from larder.sources.feed import read_feed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _feed(spark, data_dir):
    return read_feed(spark, f"{data_dir}/sf0.001/food_feed.parquet")


def test_analyses_need_no_join_and_no_python(spark, data_dir):
    cat = catalog(_feed(spark, data_dir))
    for df in (A.category_macros(cat), A.avg_sugar_by_country(cat), A.low_sugar_brands(cat),
               A.top_additives(cat), A.env_grade_by_origin(cat), A.nutrient_correlation(cat)):
        plan = _plan(df)
        assert "Join" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(A.top_additives(catalog(_feed(spark, data_dir))))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "additives_tags" in read and "product_name" not in read


def test_top_k_is_taken_per_partition(spark, data_dir):
    plan = _plan(A.top_additives(catalog(_feed(spark, data_dir))))
    assert "TakeOrderedAndProject" in plan


def test_numbering_sorts_by_range_never_in_a_single_partition(spark, data_dir):
    feed = _feed(spark, data_dir)
    ordered = spark.sql("SELECT * FROM {f} ORDER BY code ASC NULLS LAST", f=feed)
    plan = _plan(ordered)
    assert "rangepartitioning" in plan and "SinglePartition" not in plan
    numbered = assign_product_ids(feed)
    plan = _plan(numbered.select("id", "code"))
    # Ids are stored with the rows, so reading them is a plain scan.
    assert "FileScan" in plan and "Join" not in plan and "Exchange" not in plan


def test_semi_join_broadcasts_only_the_bounded_top(spark, data_dir):
    plan = _plan(A.iron_rich_in_top_categories(catalog(_feed(spark, data_dir))))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
