"""Mix document sources to target weights along a training curriculum.

Each source gets a share of all words by its weight. A source repeats its documents up to
three times; what its target cannot use beyond that goes to the others by weight. Over
training time every source follows its own weight schedule, a line from a start to an end
weight. The integral of that line is the source's cumulative demand for words; inverting it
at the place where a document lies in its source gives the document's training position.

Documents of a source are laid out in a fixed pseudo-random order. Their places are running
sums in two levels (slices of a source, then documents within a slice), so that a source
holding most rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common import stored, word_count

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SLICES = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source with ``source_size``, ``weight`` and ``target``, from rows of
    ``source`` and ``size``.

    Sources take the weights in turn, in code point order with null last. The targets add up
    to all words: ``target = min(max_repeats * source_size, level * weight)``, where the level
    is found by going through the sources in the order in which they reach their limit. Works
    on one row per source in a single task. A source without words has the target 0.
    """
    ranked = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 ((F.col("n") - 1) % len(weights) + 1).cast("int")))
              .withColumn("limit", max_repeats * F.col("source_size").cast("double")))
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "n")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    # The level if this source and all that reach their limit later stay below it.
    levels = ranked.withColumn("level", left / F.sum("weight").over(onwards))
    free = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return (levels.withColumn("level", F.max(free).over(everything))
            .select("source", "source_size", "weight",
                    F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def _position(share, start, end):
    """Training time in 0..1 at which a source whose weight runs from ``start`` to ``end`` has
    met ``share`` of its demand: the inverse of the integrated weight."""
    bend = end - start
    return F.when(F.abs(bend) < 1e-9, share).otherwise(
        (F.sqrt(start * start + bend * (start + end) * share) - start) / bend)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[int, ...] = WEIGHTS,
                max_repeats: int = MAX_REPEATS, whole_documents: bool = False,
                seed: int = 0) -> DataFrame:
    """How often and when each document is used in training, one row per row of ``docs``.

    Returns ``doc_id``, ``size`` (words), ``source``, ``source_size``, ``target``, ``taken``
    (words used, repeats counted), ``copies`` (uses, the last one possibly in part) and
    ``positions`` (training time of each use, 0 to 1). By default the last document of a
    source is used up to the word at which the target is met; with ``whole_documents`` a
    document is used if more than half of it lies before that word. The weight of a source
    changes over time from 1 to its weight, so strong sources come late.

    Null texts and texts without words have size 0 and take nothing; with
    ``whole_documents`` they are used once if their source is. Repeated rows are separate
    documents. Other columns are ignored. An empty table gives an empty result.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.col(id_col), F.lit(seed)).alias("place")))
    sized = sized.withColumn("slice", F.pmod("place", F.lit(SLICES)))
    targets = source_targets(sized, weights, max_repeats)
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    starts = (slices.alias("s").join(F.broadcast(targets.alias("t")),
                                     F.col("s.source").eqNullSafe(F.col("t.source")))
              .select("s.source", "slice", "slice_start", "source_size", "weight", "target"))
    in_slice = (Window.partitionBy("source", "slice").orderBy("place", "doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, -1))
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(in_slice), F.lit(0)))
    placed = (placed.alias("d").join(starts.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))
                                     & (F.col("d.slice") == F.col("s.slice")))
              .select("doc_id", "size", "d.source", "source_size", "target", "weight",
                      (F.col("slice_start") + F.col("before")).alias("start")))
    budget = F.round("target").cast("long")

    def use(repeat):
        start = repeat * F.col("source_size") + F.col("start")
        if whole_documents:
            half = F.col("size") / 2
            words = F.when((start + half < budget) & ((F.col("size") > 0) | (repeat == 0)), F.col("size"))
        else:
            words = F.when((start < budget) & (F.col("size") > 0), F.least(F.col("size"), budget - start))
        share = F.least(F.lit(1.0), start / F.col("target"))
        return F.struct(words.alias("words"), F.when(
            words.isNotNull(), _position(share, F.lit(1.0), F.col("weight"))).alias("position"))

    uses = F.filter(F.array(*[use(F.lit(r).cast("long")) for r in range(max_repeats)]),
                    lambda u: u["words"].isNotNull())
    return placed.withColumn("uses", uses).select(
        "doc_id", "size", "source", "source_size", "target",
        F.aggregate("uses", F.lit(0).cast("long"), lambda a, u: a + u["words"]).alias("taken"),
        F.size("uses").alias("copies"), F.col("uses.position").alias("positions"))


def in_training_order(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` as the mix uses them: each document as many times as it is taken,
    whole, sorted by training position. Documents that the mix leaves out are missing.
    ``id_col`` must not repeat; the columns stay as they are."""
    plan = mix_sources(docs, id_col, whole_documents=True, **options)
    uses = plan.select(F.col("doc_id").alias("__used"), F.explode("positions").alias("__position"))
    return (docs.join(uses, docs[id_col] == uses["__used"])
            .orderBy("__position", id_col).select(*[docs[c] for c in docs.columns]))


def source_mix(spark, sf_dir: str) -> DataFrame:
    """Mix all documents of a corpus: words taken of each document, near its source's target."""
    mix = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "positions")
