"""Exact top-k search by inner product, with a uniform threshold in three phases.

A score is the sum of partial scores, one for each of ``PARTS`` stretches of the vector's
components. First, every block of vectors lists for each query the k best by each partial
score, with their full scores. The k-th best of all these is a cutoff that no member of the
true top k falls below. Then the cutoffs go to all blocks, which collect the vectors with a
partial score of at least cutoff / PARTS: a vector below that in every part cannot reach the
cutoff. Last, the collected vectors' full scores are computed, and the k best are kept.

Vectors are packed into blocks of rows; every block of queries meets every block of vectors
once, and those meetings are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common import partitions, stored

PARTS = 2
BLOCK_ROWS = 1024
_BLOCK = "ids binary, vectors binary, width int"


def quantized(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and integer ``vector`` (``floor(scale * x)``) of the rows whose vector is neither
    null nor holds a null or non-finite component."""
    v = f"`{vector_col}`"
    fine = f"{v} IS NOT NULL AND forall({v}, x -> x IS NOT NULL AND abs(cast(x AS double)) < double('Infinity'))"
    return vectors.where(fine).select(
        F.col(id_col).cast("long").alias("id"),
        F.expr(f"transform({v}, x -> cast(floor({scale} * cast(x AS double)) AS bigint))").alias("vector"))


def _pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of at most BLOCK_ROWS vectors as one matrix each, short vectors filled with 0."""
    for frame in frames:
        for at in range(0, len(frame), BLOCK_ROWS):
            part = frame.iloc[at:at + BLOCK_ROWS]
            width = max(map(len, part["vector"]))
            matrix = np.zeros((len(part), width), np.int64)
            for row, v in zip(matrix, part["vector"]):
                row[:len(v)] = v
            yield pd.DataFrame({"ids": [part["id"].to_numpy(np.int64).tobytes()],
                                "vectors": [matrix.tobytes()], "width": [width]})


def _unpack(ids: bytes, vectors: bytes, width: int, full: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    matrix = np.zeros((len(ids), full), np.int64)
    matrix[:, :width] = np.frombuffer(vectors, np.int64).reshape(len(ids), width)
    return ids, matrix


def _partial_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Scores by part, query and vector. Floating point is exact below 2**53, beyond that
    integers are multiplied."""
    width = queries.shape[1]
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(width, 1)
    if bound >= 2**63:
        raise OverflowError("inner products do not fit into a long")
    kind = np.float64 if bound < 2**53 else np.int64
    return np.stack([(queries[:, s].astype(kind) @ vectors[:, s].astype(kind).T).astype(np.int64)
                     for s in (slice(width * p // PARTS, width * (p + 1) // PARTS) for p in range(PARTS))])


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, smaller ids first among equals."""
    if len(scores) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        keep = np.flatnonzero(scores >= edge)
    else:
        keep = np.arange(len(scores))
    return keep[np.lexsort((ids[keep], -scores[keep]))[:k]]


def _search(k: int, with_cutoffs: bool):
    """Scores of one block of queries against one block of vectors, a row per query and hit."""
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples(index=False):
                full = max(r.query_width, r.width)
                query_ids, queries = _unpack(r.query_ids, r.query_vectors, r.query_width, full)
                ids, vectors = _unpack(r.ids, r.vectors, r.width, full)
                parts = _partial_scores(queries, vectors)
                total = parts.sum(axis=0)
                cutoffs = dict(zip(r.cutoff_ids, r.cutoffs)) if with_cutoffs else {}
                found = []
                for q, query_id in enumerate(query_ids):
                    if with_cutoffs:
                        cutoff = cutoffs.get(query_id)
                        at = np.arange(len(ids)) if cutoff is None else np.flatnonzero(
                            (parts[:, q] * PARTS >= cutoff).any(axis=0))
                        if cutoff is not None:
                            at = at[total[q, at] >= cutoff]
                    else:  # one more, as the query itself may be among them
                        at = np.unique(np.concatenate([_best(p[q], ids, k + 1) for p in parts]))
                    at = at[ids[at] != query_id]
                    at = at[_best(total[q, at], ids[at], k)]
                    found.append((np.full(len(at), query_id), ids[at], total[q, at]))
                q, v, s = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"query_id": q, "vec_id": v, "score": s})
    return search


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each row where ``is_query`` holds:
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller id.

    Components are turned into integers ``floor(scale * x)``, so scores are exact. Rows with a
    null vector, or with null or non-finite components, take no part; shorter vectors count as
    filled with zeros. All rows but those with the query's own id are candidates. If there are
    fewer than ``k``, all are returned; an empty table gives an empty result. ``id_col`` must
    not repeat among queries. Other columns are ignored.
    """
    slots = 2 * partitions(vectors)
    spread = quantized(vectors, id_col, vector_col, scale).repartition(slots)
    blocks = spread.mapInPandas(_pack, _BLOCK).withColumn(
        "slot", F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(slots)))
    blocks = stored(blocks)
    chosen = quantized(vectors.where(is_query), id_col, vector_col, scale)
    query_blocks = stored(chosen.repartition(max(1, -(-chosen.count() // BLOCK_ROWS))).mapInPandas(_pack, _BLOCK)
                          .select(F.monotonically_increasing_id().alias("block"), F.col("ids").alias("query_ids"),
                                  F.col("vectors").alias("query_vectors"), F.col("width").alias("query_width")))
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))).alias("slot")
    hit = "query_id long, vec_id long, score long"

    listed = _ranked(query_blocks.select("*", everywhere).join(blocks, "slot").mapInPandas(_search(k, False), hit), k)
    cutoffs = listed.where(F.col("rank") == k).select("query_id", "score")
    owners = query_blocks.mapInPandas(_owners, "block long, query_id long")
    by_block = owners.join(cutoffs, "query_id", "left").where("score IS NOT NULL").groupBy("block").agg(
        F.collect_list("query_id").alias("cutoff_ids"), F.collect_list("score").alias("cutoffs"))
    informed = query_blocks.join(by_block, "block", "left").withColumns(
        {c: F.coalesce(c, F.expr("cast(array() AS array<bigint>)")) for c in ("cutoff_ids", "cutoffs")})
    hits = stored(informed).select("*", everywhere).join(blocks, "slot").mapInPandas(_search(k, True), hit)
    return _ranked(hits, k).select("query_id", "rank", "vec_id", "score")


def _owners(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for r in frame.itertuples(index=False):
            ids = np.frombuffer(r.query_ids, np.int64)
            yield pd.DataFrame({"block": np.full(len(ids), r.block), "query_id": ids})


def nearest_embeddings(spark, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_k(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
