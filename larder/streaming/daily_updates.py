"""Daily change counts from the delta exports, read as a stream.

The delta exports arrive as files; rows can be late (a later file than their modification
time) and can repeat. The stream validates each row, derives its change day from the
modification time (not from the file it arrived in) and appends the (day, code, time)
changes to a Parquet table through Spark's exactly-once file sink. Progress is saved in a
checkpoint folder, so a restart resumes after the last committed batch without counting
anything twice.

No watermark drops late rows, and no streaming state grows with the data: repeats are
removed when the daily counts are read, by a two-level aggregate (day and code first, then
day), which also spreads a day that holds a large share of all changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

_INTEGER = r"^-?[0-9]+$"
CHANGE_LOG = "code string, last_modified_t long, day date"


def changes(updates: DataFrame) -> DataFrame:
    """(day, code, last_modified_t) for every row with an integer modification time."""
    t = F.col("last_modified_t")
    valid = updates.where(t.rlike(_INTEGER) & F.col("code").isNotNull())
    seconds = valid.select("code", t.try_cast("long").alias("last_modified_t"))
    # Years 1 to 9999; a larger number is no time.
    seconds = seconds.where(F.col("last_modified_t").between(-62135596800, 253402300799))
    # The UTC calendar day by arithmetic, independent of the session time zone.
    day = F.expr("date_from_unix_date(CAST(floor(last_modified_t / 86400) AS INT))")
    return seconds.select(day.alias("day"), "code", "last_modified_t")


def start_change_log(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     pattern: str | None = None, schema: StructType | None = None,
                     files_per_batch: int | None = None) -> StreamingQuery:
    """Start the stream from the Parquet delta files under folder ``source`` (optionally
    only the file names matching glob ``pattern``) into the change log at ``sink``.

    Runs until every available file is processed (``availableNow``), by default all
    at once, else in batches of ``files_per_batch`` files. Call again after new files arrive or after a stop.
    """
    options = {"recursiveFileLookup": "true"}
    if pattern is not None:
        options["pathGlobFilter"] = pattern
    reader = spark.readStream.options(**options)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if schema is None:
        schema = StructType([StructField(c, StringType(), True)
                             for c in spark.read.options(**options).parquet(source).columns])
    stream = reader.schema(schema).parquet(source)
    return (changes(stream).writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).partitionBy("day")
            .outputMode("append").trigger(availableNow=True).start())


def daily_counts(change_log: DataFrame) -> DataFrame:
    """(day, changes, products): distinct (code, time) pairs and distinct codes per day."""
    per_code = (change_log.groupBy("day", "code")
                .agg(F.count_distinct("last_modified_t").alias("n")))
    return (per_code.groupBy("day")
            .agg(F.sum("n").cast("long").alias("changes"), F.count("*").cast("long").alias("products"))
            .orderBy("day"))


def daily_update_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        pattern: str | None = None) -> DataFrame:
    """Bring the change log up to date with every delta file, then count changes per day."""
    query = start_change_log(spark, source, sink, checkpoint, pattern)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    # Without any valid change the log has no files to take its columns from.
    return daily_counts(spark.read.schema(CHANGE_LOG).parquet(sink))
