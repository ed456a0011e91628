"""Predicting missing nutrition grades with a multinomial logistic regression (Spark MLlib).

Products graded a to e are the labelled set; products with no grade are scored. Missing
features are filled with the labelled set's means (taken before the train/validation split,
so validation rows influence them). The split is a seeded hash of the product id, so it
does not depend on partitioning or cluster size. The model minimises the summed log-loss
plus half the squared coefficients (intercepts unpenalised) on unscaled features, which is
Spark's objective with ``regParam = 1 / n_train`` and no standardisation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.layout import GRADE_FEATURES, GRADES

FEATURES = list(GRADE_FEATURES)


def grade_features(cat: DataFrame) -> DataFrame:
    """id, product_name, nutriscore_grade and the eight features, NULLs kept."""
    return cat.select("id", "product_name", "nutriscore_grade", *FEATURES)


def label_role(grade) -> F.Column:
    """'labelled' for grades a to e, 'predict' for NULL grades, NULL (unused) otherwise."""
    g = F.col(grade) if isinstance(grade, str) else grade
    return (F.when(g.isin(list(GRADES)), F.lit("labelled"))
            .when(g.isNull(), F.lit("predict")))


def split_labelled_rows(features: DataFrame) -> DataFrame:
    """id, nutriscore_grade, role for the labelled and to-predict products."""
    return (features.select("id", "nutriscore_grade", label_role("nutriscore_grade").alias("role"))
            .where(F.col("role").isNotNull()))


def feature_means(features: DataFrame) -> dict[str, float]:
    """Means of the eight features over the labelled rows; fails on a feature with no value."""
    labelled = features.where(F.col("nutriscore_grade").isin(list(GRADES)))
    row = labelled.agg(*[F.avg(c).alias(c) for c in FEATURES]).first()
    empty = [c for c in FEATURES if row is None or row[c] is None]
    if empty:
        raise ValueError(f"no labelled product has a value for: {', '.join(empty)}")
    return {c: float(row[c]) for c in FEATURES}


def impute_feature_means(features: DataFrame, means: dict[str, float] | None = None) -> DataFrame:
    """id, role and the eight features with each NULL replaced by the labelled mean."""
    means = means or feature_means(features)
    return (features.select("id", label_role("nutriscore_grade").alias("role"),
                            *[F.coalesce(F.col(c), F.lit(means[c])).alias(c) for c in FEATURES])
            .where(F.col("role").isNotNull()))


def split_column(fraction: float = 0.2, seed: int = 42, id_col: str = "id") -> F.Column:
    """'validation' for about ``fraction`` of ids, 'train' otherwise, from a seeded md5 hash."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(id_col).cast("string")))
    u = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(16 ** 8))
    return F.when(u < F.lit(fraction), F.lit("validation")).otherwise(F.lit("train"))


def train_validation_split(labelled: DataFrame, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """id and split ('train' or 'validation') for every labelled row."""
    return labelled.select("id", split_column(fraction, seed).alias("split"))


def _label_index() -> F.Column:
    idx = F.array_position(F.array(*[F.lit(g) for g in GRADES]), F.col("nutriscore_grade")) - 1
    # Declare all five classes so a grade absent from training still gets coefficients.
    meta = {"ml_attr": {"type": "nominal", "name": "label", "vals": list(GRADES)}}
    return idx.cast("double").alias("label", metadata=meta)


def _assembled(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


@dataclass
class GradeModelRun:
    """Everything one training run produces."""
    model: LogisticRegressionModel
    prepared: DataFrame       # labelled and to-predict rows: id, role, split, features, label
    means: dict[str, float]
    n_train: int


def prepare(features: DataFrame, fraction: float = 0.2, seed: int = 42,
            means: dict[str, float] | None = None) -> tuple[DataFrame, dict[str, float]]:
    """Labelled and to-predict rows with imputed features, label index and split."""
    means = means or feature_means(features)
    rows = (features.select("id", "product_name", "nutriscore_grade",
                            label_role("nutriscore_grade").alias("role"),
                            *[F.coalesce(F.col(c), F.lit(means[c])).alias(c) for c in FEATURES])
            .where(F.col("role").isNotNull())
            .withColumn("split", F.when(F.col("role") == "labelled", split_column(fraction, seed))))
    rows = rows.withColumn("label", _label_index())
    return _assembled(rows), means


def fit_grade_model(train: DataFrame, max_iter: int = 1000, tol: float = 1e-8,
                    rows_per_partition: int = 200_000) -> LogisticRegressionModel:
    """Fit the multinomial model on assembled training rows (``features``, ``label``).

    Every optimiser iteration is one pass over the rows, so the rows are coalesced to about
    ``rows_per_partition`` per partition: small inputs do not pay for idle tasks at every
    iteration, large inputs keep the cluster's parallelism.
    """
    n = train.count()
    if n == 0:
        raise ValueError("no training rows")
    parts = max(1, min(train.rdd.getNumPartitions(), math.ceil(n / rows_per_partition)))
    lr = LogisticRegression(family="multinomial", featuresCol="features", labelCol="label",
                            maxIter=max_iter, tol=tol, regParam=1.0 / n, elasticNetParam=0.0,
                            standardization=False, fitIntercept=True)
    return lr.fit(train.coalesce(parts))


def train_grade_model(features: DataFrame, fraction: float = 0.2, seed: int = 42,
                      max_iter: int = 1000) -> GradeModelRun:
    """Impute, split and fit on the training rows; the prepared rows are checkpointed
    because fitting reads them many times."""
    prepared, means = prepare(features, fraction, seed)
    prepared = prepared.checkpoint(eager=True)
    train = prepared.where(F.col("split") == "train")
    model = fit_grade_model(train, max_iter)
    return GradeModelRun(model, prepared, means, train.count())


def coefficient_table(model: LogisticRegressionModel) -> DataFrame:
    """(grade, term, coefficient): 8 feature coefficients and an intercept per grade."""
    spark = SparkSession.active()
    coef = model.coefficientMatrix.toArray()
    icpt = model.interceptVector.toArray()
    rows = []
    for gi, g in enumerate(GRADES):
        for fi, f in enumerate(FEATURES):
            rows.append((g, f, float(coef[gi][fi])))
        rows.append((g, "intercept", float(icpt[gi])))
    return spark.createDataFrame(rows, "grade string, term string, coefficient double")


def predict(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Rows with a ``predicted_nutriscore_grade`` column from the model's class index."""
    scored = model.transform(rows)
    grades = F.array(*[F.lit(g) for g in GRADES])
    return scored.withColumn("predicted_nutriscore_grade",
                             F.element_at(grades, F.col("prediction").cast("int") + 1))


def classification_report(pairs: DataFrame, label: str = "nutriscore_grade",
                          prediction: str = "predicted_nutriscore_grade") -> DataFrame:
    """Precision, recall, F1 and support per grade, accuracy, macro and weighted means.

    Only the confusion counts (at most 25 rows) are aggregated further; a zero
    denominator gives 0.
    """
    spark = pairs.sparkSession
    conf = pairs.groupBy(F.col(label).alias("t"), F.col(prediction).alias("p")).count()
    grades = spark.createDataFrame([(g,) for g in GRADES], "g string")
    per_true = conf.groupBy(F.col("t").alias("g")).agg(F.sum("count").alias("support"))
    per_pred = conf.groupBy(F.col("p").alias("g")).agg(F.sum("count").alias("predicted"))
    hits = conf.where(F.col("t") == F.col("p")).select(F.col("t").alias("g"), F.col("count").alias("tp"))
    zero = F.lit(0.0)
    per = (grades.join(per_true, "g", "left").join(per_pred, "g", "left").join(hits, "g", "left")
           .select("g", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                          for c in ("support", "predicted", "tp")]))
    per = per.select(
        F.col("g").alias("label"),
        F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), zero).alias("precision"),
        F.coalesce(F.try_divide(F.col("tp"), F.col("support")), zero).alias("recall"),
        "support", "tp")
    per = per.withColumn("f1_score", F.coalesce(F.try_divide(
        2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), zero))
    totals = per.agg(F.sum("support").alias("n"), F.sum("tp").alias("tp"),
                     F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1_score").alias("mf"),
                     F.sum(F.col("precision") * F.col("support")).alias("wp"),
                     F.sum(F.col("recall") * F.col("support")).alias("wr"),
                     F.sum(F.col("f1_score") * F.col("support")).alias("wf"))
    acc = F.coalesce(F.try_divide(F.col("tp"), F.col("n")), zero)
    summary = totals.select(F.inline(F.array(
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1_score"), F.col("n").cast("long").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1_score"),
                 F.col("n").cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"),
                 F.coalesce(F.try_divide(F.col("wp"), F.col("n")), zero).alias("precision"),
                 F.coalesce(F.try_divide(F.col("wr"), F.col("n")), zero).alias("recall"),
                 F.coalesce(F.try_divide(F.col("wf"), F.col("n")), zero).alias("f1_score"),
                 F.col("n").cast("long").alias("support")))))
    cols = ["label", "precision", "recall", "f1_score", "support"]
    return per.select(*[F.col(c).cast("double") if c in ("precision", "recall", "f1_score") else F.col(c)
                        for c in cols]).unionByName(summary.select(*cols))


def predicted_grade_counts(predictions: DataFrame) -> DataFrame:
    """Products per predicted grade."""
    return predictions.groupBy("predicted_nutriscore_grade").count()
