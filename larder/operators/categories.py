"""Predicting the main category of products without one, by rules learned from the others.

A product's features are its whole name, the words of its name and its ingredients. A rule says which
category most products with a feature have, and how surely. A product gets the category of its surest
rule; a rule for its whole name comes first. There is one rule per feature, however many categories
there are, so the rules are joined with the products' features without multiplying them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How many standard deviations the sureness of a rule stays below the share it was learned from.
CAUTION = 3
HELD_OUT = 10  # one labelled product in so many


def features(products: DataFrame) -> DataFrame:
    """(id, main_category, whole_name, feature) with every feature of a product once."""
    return products.selectExpr("id", "main_category", r"""explode(array_distinct(concat(
        filter(array(named_struct('whole_name', true, 'feature', product_name)), f -> f.feature != ''),
        transform(filter(split(lower(coalesce(product_name, '')), '[^\\p{L}\\p{M}\\p{N}]+'), w -> w != ''),
                  w -> named_struct('whole_name', false, 'feature', concat('word ', w))),
        transform(filter(coalesce(ingredients_tags, array()), i -> i != ''),
                  i -> named_struct('whole_name', false, 'feature', concat('ingredient ', i)))))) AS f""").select("id", "main_category", "f.*")


def learn_rules(labelled: DataFrame) -> DataFrame:
    """(whole_name, feature, category, sureness): the most frequent category of each feature, and the
    lower end of the range in which its share probably lies."""
    counts = features(labelled).groupBy("whole_name", "feature", "main_category").agg(F.count("*").alias("n"))
    rules = counts.groupBy("whole_name", "feature").agg(
        F.sum("n").alias("total"), F.max(F.struct("n", "main_category")).alias("best"))
    z = CAUTION**2
    return rules.withColumn("p", F.expr("best.n / total")).selectExpr(
        "whole_name", "feature", "best.main_category AS category",
        f"(p + {z} / (2 * total) - {CAUTION} * sqrt(p * (1 - p) / total + {z} / (4 * total * total))) / (1 + {z} / total) AS sureness")


def predict_categories(labelled: DataFrame, products: DataFrame) -> DataFrame:
    """``products`` with ``predicted_category``, learned from ``labelled``; both have ``id``,
    ``product_name``, ``ingredients_tags`` and ``main_category``.

    A product without any rule surer than the share of the most frequent category gets that category;
    NULL if nothing is labelled."""
    usual = (labelled.groupBy("main_category").agg(F.count("*").alias("n"))
             .agg(F.max(F.struct("n", "main_category")).alias("best"), F.sum("n").alias("total"))
             .selectExpr("best.main_category", "best.n / total AS share").first())
    rules = learn_rules(labelled).where(F.col("whole_name") | (F.col("sureness") > F.lit(usual["share"] or 0.0)))
    # Merged, as Spark takes the features for smaller than they are and would send them all to its driver.
    chosen = (features(products).drop("main_category").join(rules.hint("merge"), ["whole_name", "feature"])
              .groupBy("id").agg(F.max(F.struct("whole_name", "sureness", "category")).alias("rule")))
    return products.join(chosen.hint("merge"), "id", "left").select(
        *[products[c] for c in products.columns],
        F.coalesce("rule.category", F.lit(usual["main_category"]).cast("string")).alias("predicted_category"))


def held_out_accuracy(labelled: DataFrame) -> DataFrame:
    """(products, accuracy, usual_share) over one labelled product in ten that the rules have not seen;
    ``usual_share`` is the share of the most frequent category there."""
    held_out = F.pmod(F.xxhash64("id"), F.lit(HELD_OUT)) == 0
    judged = predict_categories(labelled.where(~held_out), labelled.where(held_out))
    right = F.col("main_category").eqNullSafe(F.col("predicted_category")).cast("long")
    return (judged.groupBy("main_category").agg(F.count("*").alias("n"), F.sum(right).alias("right"))
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("products"), (F.sum("right") / F.sum("n")).alias("accuracy"),
                 (F.max("n") / F.sum("n")).alias("usual_share")))
