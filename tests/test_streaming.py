"""Daily change counts from delta files read as a stream, across restarts."""

import datetime
from collections import defaultdict

from larder.plans import jobs
from larder.streaming.daily_updates import daily_update_counts

DAY = 86400
T0 = 1740787200  # 2025-03-01 00:00:00 UTC


def _write(spark, folder, name, rows):
    df = spark.createDataFrame(rows, "delta_file string, code string, last_modified_t string")
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _expected(rows):
    pairs = {(c, int(t)) for _, c, t in rows if t is not None and t.lstrip("-").isdigit()}
    days = defaultdict(set)
    for c, t in pairs:
        days[datetime.datetime.fromtimestamp(t, datetime.timezone.utc).date()].add((c, t))
    return {d: (len(p), len({c for c, _ in p})) for d, p in days.items()}


def _got(df):
    return {r["day"]: (r["changes"], r["products"]) for r in df.collect()}


def test_late_and_repeated_rows_count_once_across_restarts(spark, scratch):
    # Delta rows made up for the test: a repeat, a late change and a malformed time.
    source = f"{scratch}/deltas"
    sink, progress = f"{scratch}/changes", f"{scratch}/progress"
    first = [("d1", "A", str(T0 + 10)), ("d1", "B", str(T0 + 20)), ("d1", "A", str(T0 + 10)),
             ("d1", "C", "not-a-time"), ("d1", "A", str(T0 + 30))]
    _write(spark, source, "day1", first)
    assert _got(daily_update_counts(spark, source, sink, progress)) == _expected(first)

    # The next file repeats a row and brings a late change for the first day.
    second = [("d2", "A", str(T0 + 10)), ("d2", "B", str(T0 + DAY + 5)), ("d2", "D", str(T0 + 40))]
    _write(spark, source, "day2", second)
    assert _got(daily_update_counts(spark, source, sink, progress)) == _expected(first + second)

    # A restart with nothing new changes nothing.
    assert _got(daily_update_counts(spark, source, sink, progress)) == _expected(first + second)


def test_a_time_too_large_for_a_number_is_ignored(spark, scratch):
    rows = [("d1", "A", str(T0)), ("d1", "B", "12345678901234567890"), ("d1", "C", "999999999999999")]
    _write(spark, f"{scratch}/deltas", "day1", rows)
    got = _got(daily_update_counts(spark, f"{scratch}/deltas", f"{scratch}/changes", f"{scratch}/progress"))
    assert got == _expected(rows[:1])


def test_job_reads_a_folder_of_part_files_and_a_replaced_table(spark, scratch):
    table = f"{scratch}/feed_updates.parquet"
    schema = "delta_file string, code string, last_modified_t string"
    rows = [("d1", str(i), str(T0 + i * DAY // 10)) for i in range(40)]
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(table)
    assert _got(jobs.daily_update_counts(spark, scratch)) == _expected(rows)
    assert _got(jobs.daily_update_counts(spark, scratch)) == _expected(rows)
    spark.createDataFrame(rows[:7], schema).repartition(2).write.mode("overwrite").parquet(table)
    assert _got(jobs.daily_update_counts(spark, scratch)) == _expected(rows[:7])


def test_no_valid_change_gives_an_empty_result(spark, scratch):
    for name, rows in (("empty", []), ("invalid", [("d1", "A", "not-a-time"), ("d1", None, str(T0))])):
        _write(spark, f"{scratch}/{name}", "day1", rows)
        counts = daily_update_counts(spark, f"{scratch}/{name}", f"{scratch}/{name}-changes", f"{scratch}/{name}-progress")
        assert counts.columns == ["day", "changes", "products"] and counts.count() == 0
