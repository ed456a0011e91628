"""Merging delta exports: the newest version of each updated code wins."""

from collections import Counter

from larder.operators.updates import apply_feed_updates

COLS = "code string, last_modified_t string, product_name string"


def test_newest_version_wins_and_untouched_rows_stay(spark):
    # Made-up products and versions.
    feed = spark.createDataFrame([
        ("1", "100", "old one"), ("2", "300", "newer than its delta"), ("3", "100", "same"),
        ("3", "100", "same"), (None, "100", "no code"), ("4", "100", "four")], COLS)
    updates = spark.createDataFrame([
        ("f1", "1", "200", "one v2"), ("f2", "1", "150", "late one"), ("f1", "2", "250", "stale two"),
        ("f1", "5", "100", "new five"), ("f2", "5", "100", "new five again"), ("f1", "4", "x", "bad time")],
        "delta_file string, " + COLS)
    got = Counter(tuple(r) for r in apply_feed_updates(feed, updates).collect())
    assert got == Counter([("1", "200", "one v2"), ("2", "300", "newer than its delta"),
                           ("3", "100", "same"), ("3", "100", "same"), (None, "100", "no code"),
                           ("4", "100", "four"), ("5", "100", "new five again")])
