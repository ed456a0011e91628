"""Finding the frequent spelling that a rare one is probably a variant of."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.matching import composed

# Spellings may differ by one character in so many.
CHARACTERS_PER_EDIT = 6


def _pieces(length: str, edits: str) -> str:
    """SQL: number, start and size of the ``edits`` + 1 pieces that a text of ``length`` is cut into."""
    return (f"transform(sequence(0, {edits}), i -> named_struct('i', i, 'start', i * {length} DIV ({edits} + 1), "
            f"'size', (i + 1) * {length} DIV ({edits} + 1) - i * {length} DIV ({edits} + 1)))")


def spelling_variants(spellings: DataFrame, max_distance: int = 2, min_ratio: int = 10) -> DataFrame:
    """(spelling, products, suggested, suggested_products, distance) for every spelling that a much more
    frequent one resembles.

    ``spellings`` holds each ``spelling`` once with its number of ``products``. Another spelling is
    suggested if it has at least ``min_ratio`` times as many products and differs, in lower case, by at
    most ``max_distance`` edits and one edit in six characters: the nearest one, then the most frequent.

    Frequent spellings are cut into one piece more than edits are allowed, so that one piece stays
    whole, moved by as many characters at most. Only spellings that share such a piece are compared.
    """
    # The shorter of two texts that k edits may part has at least (CHARACTERS_PER_EDIT - 1) * k characters.
    edits = f"least({max_distance}, {{}} DIV {CHARACTERS_PER_EDIT - 1})"
    rows = (spellings.where("spelling != ''").withColumn("form", composed(F.col("spelling")))
            .withColumn("length", F.length("form")))
    frequent = (rows.where(F.col("products") >= min_ratio)
                .selectExpr("spelling AS suggested", "products AS suggested_products", "form AS other", "length AS size",
                            f"explode({_pieces('length', edits.format('length'))}) AS piece")
                .selectExpr("suggested", "suggested_products", "other",
                            "struct(size, piece.i, substring(other, piece.start + 1, piece.size) AS text) AS key"))
    probes = (rows.selectExpr("*", f"explode(sequence(greatest(length - {max_distance}, 1), length + {max_distance})) AS size")
              .withColumn("edits", F.expr(edits.format("size"))).where("abs(size - length) <= edits")
              .selectExpr("*", f"explode({_pieces('size', 'edits')}) AS piece")
              .selectExpr("*", "explode(sequence(-edits, edits)) AS shift")
              .where("piece.start + shift >= 0 AND piece.start + shift + piece.size <= length")
              .selectExpr("spelling", "products", "form",
                          "struct(size, piece.i, substring(form, piece.start + shift + 1, piece.size) AS text) AS key"))
    return (probes.join(frequent, "key")
            .where(f"spelling != suggested AND suggested_products >= {min_ratio} * products")
            .withColumn("distance", F.levenshtein("form", "other"))
            .where(f"distance <= {max_distance} AND distance * {CHARACTERS_PER_EDIT} <= greatest(length(form), length(other))")
            .groupBy("spelling", "products")
            .agg(F.min(F.struct("distance", (-F.col("suggested_products")).alias("fewer"), "suggested")).alias("best"))
            .selectExpr("spelling", "products", "best.suggested", "-best.fewer AS suggested_products", "best.distance"))
