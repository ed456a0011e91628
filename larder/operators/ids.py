"""Dense, ordered row numbers (1..n) without funnelling rows through one task.

A plain ``row_number()`` over an unpartitioned window moves every row to a single task.
Instead the first few sort columns alone are range-partitioned and counted, which tells where
every range of rows starts. The whole rows then go straight to the partition of their range, are
sorted there by the full order and stored once, numbered from the start of their range.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from larder.functions.text import ident
from larder.session import checkpoint_root, scratch_path

# How many sort columns decide the partition. Rows that agree in all of them share one.
RANGE_COLUMNS = 4
RANGE_ROWS = 20_000
_TIE = "__scan_position"
_RANGE = "__range"
_TEXTS = "__texts"


def number_rows(df: DataFrame, order: list[str], id_col: str = "id", path: str | None = None) -> DataFrame:
    """Return ``df`` with ``id_col`` = 1..n following ``order``, stored at ``path``.

    ``order`` lists SQL expressions sorted ascending with NULLs last, for instance
    ``['`code`', '`url`']``. Without ``path`` a new folder in the workspace is used. ``df`` is read
    twice and must give the same rows each time. If the partitioning key is the whole order, the scan
    position breaks ties, which also splits a value that many rows share.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "numbered")
    rows = df.drop(id_col)
    numbered = _by_position(rows, order) if len(order) <= RANGE_COLUMNS else _by_range(rows, order)
    numbered.selectExpr(f"__id AS `{id_col}`", *[f"`{c}`" for c in rows.columns]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _by_range(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``__id``, each range of rows in one partition."""
    spark = rows.sparkSession
    leading = order[:RANGE_COLUMNS]
    # Compares as the order does: a flag before each value puts NULLs last.
    key = F.struct(*[c for i, o in enumerate(leading) for c in (F.expr(o).isNull().alias(f"n{i}"), F.expr(o).alias(f"k{i}"))])
    # Ranges small enough to be sorted in memory, however large the table is.
    count = rows.count()
    ranges = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), count // 2000), count // RANGE_ROWS)
    found = (rows.select(key.alias("key")).repartitionByRange(ranges, "key")
             .groupBy(F.spark_partition_id()).agg(F.max("key").alias("last"), F.count("*").alias("n")).orderBy("last"))
    counted = found.select("last", "n").collect()  # one row per range
    lasts = [last for last, _ in counted[:-1]]
    starts = [0, *accumulate(n for _, n in counted[:-1])]
    # A binary search for the number of ranges that end before the row, which is also its partition. Constants
    # spare the wide rows a join.
    at = F.lit(0)
    if lasts:
        types = found.schema["last"].dataType.fields
        bounds = F.array(*[F.struct(*[F.lit(v).cast(t.dataType).alias(t.name) for v, t in zip(last, types)]) for last in lasts])
        steps = F.array(*[F.lit(2**i) for i in reversed(range(len(lasts).bit_length()))])
        at = F.aggregate(steps, at, lambda n, step: F.when(F.get(bounds, n + step - 1) < key, n + step).otherwise(n))
    packed, unpack = _packed(rows, at)
    ordered = unpack(packed.repartitionById(len(starts), F.col(_RANGE))).sortWithinPartitions(*[F.expr(o).asc_nulls_last() for o in order])
    # The lower 33 bits of this id are the row's position in its partition.
    position = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    return ordered.withColumn("__id", F.get(F.array(*map(F.lit, starts)), F.spark_partition_id()).cast("long") + position + 1)


def _packed(rows: DataFrame, at: Column) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``rows`` with their range and all text columns in one, and what undoes that.

    A row of many short or missing texts takes much less room in a shuffle that way, as each column of
    its own costs eight bytes that hardly compress."""
    texts = [f.name for f in rows.schema.fields if f.dataType == StringType()]
    others = [ident(c) for c in rows.columns if c not in texts]
    packed = rows.select(at.alias(_RANGE), F.to_json(F.array(*map(ident, texts))).alias(_TEXTS), *others)
    places = {c: i for i, c in enumerate(texts)}

    def unpack(df: DataFrame) -> DataFrame:
        # No text is too long, and one that cannot be read back is an error.
        options = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}
        return (df.withColumn(_TEXTS, F.from_json(_TEXTS, "array<string>", options))
                .selectExpr(*[f"{_TEXTS}[{places[c]}] AS {ident(c)}" if c in places else ident(c) for c in rows.columns]))

    return packed, unpack


def _by_position(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``__id``; rows that are equal in all of ``order`` are spread by their scan position.

    That position may differ when the rows are read again, so the sorted rows are checkpointed first."""
    checkpoint_root(rows.sparkSession)
    keys = [F.expr(o).asc_nulls_last() for o in [*order, _TIE]]
    rows = (rows.withColumn(_TIE, F.monotonically_increasing_id())
            .repartitionByRange(*keys).sortWithinPartitions(*keys).drop(_TIE).checkpoint())
    rows = rows.withColumns({"__part": F.spark_partition_id(), "__at": F.monotonically_increasing_id()})
    # One row per partition, so one task may sum them up and the result may be broadcast.
    parts = rows.groupBy("__part").agg(F.count("*").alias("n"), F.min("__at").alias("__first"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("__part", "__first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start"))
    return rows.join(F.broadcast(starts), "__part").withColumn("__id", F.expr("__start + __at - __first + 1"))
