"""The grade model: the fitted coefficients minimise the stated objective, the report
follows its definitions, and predictions beat the majority class."""

import numpy as np
from pyspark.sql import functions as F

from larder.layout import GRADES
from larder.operators import model as M
from larder.operators.normalize import assign_product_ids, catalog
from larder.sources.feed import read_feed


def _log_loss(x, y, w, b):
    z = x @ w.T + b
    z -= z.max(axis=1, keepdims=True)
    p = np.exp(z)
    p /= p.sum(axis=1, keepdims=True)
    return -np.log(p[np.arange(len(y)), y]).sum() + 0.5 * (w ** 2).sum(), p


def _minimum(x, y, classes):
    """The least penalised log-loss, by Newton's method on all coefficients."""
    design = np.column_stack([x, np.ones(len(x))])
    width = design.shape[1]
    theta = np.zeros((classes, width))
    penalty = np.r_[np.ones(width - 1), 1e-9]
    for _ in range(60):
        loss, p = _log_loss(x, y, theta[:, :-1], theta[:, -1])
        gradient = (p - np.eye(classes)[y]).T @ design + theta * penalty
        hessian = np.zeros((classes * width, classes * width))
        for i in range(classes):
            for j in range(classes):
                weight = p[:, i] * ((i == j) - p[:, j])
                hessian[i * width:(i + 1) * width, j * width:(j + 1) * width] = (design.T * weight) @ design
        hessian += np.diag(np.tile(penalty, classes))
        theta -= np.linalg.solve(hessian, gradient.ravel()).reshape(theta.shape)
    return loss


def test_fit_reaches_the_penalised_log_loss_minimum(spark):
    # Made-up features: four classes drawn, the fifth grade never appears in training.
    rng = np.random.default_rng(7)
    n = 400
    y = rng.integers(0, 4, n)
    x = rng.normal(size=(n, 8)) + y[:, None] * 0.7
    rows = [(i + 1, GRADES[int(c)], *map(float, xi)) for i, (c, xi) in enumerate(zip(y, x))]
    df = spark.createDataFrame(rows, ["id", "nutriscore_grade", *M.FEATURES])
    prepared, _ = M.prepare(df.withColumn("product_name", F.lit("p")))
    train = prepared.where("role = 'labelled'")
    model = M.fit_grade_model(train)
    w = model.coefficientMatrix.toArray()
    b = model.interceptVector.toArray()
    assert w.shape == (5, 8)
    labels = np.array([r["label"] for r in train.select("label").collect()], dtype=int)
    feats = np.array([r["features"].toArray() for r in train.select("features").collect()])
    # The fifth grade adds nothing to the least loss, so the minimum is that over four.
    assert _log_loss(feats, labels, w, b)[0] <= _minimum(feats, labels, 4) * (1 + 1e-4)
    coef = M.coefficient_table(model)
    assert coef.count() == 45
    assert coef.where("grade = 'e'").count() == 9


def test_classification_report_definitions(spark):
    pairs = spark.createDataFrame(
        [("a", "a"), ("a", "a"), ("a", "b"), ("b", "b"), ("c", "a")],
        "nutriscore_grade string, predicted_nutriscore_grade string")
    rep = {r["label"]: r for r in M.classification_report(pairs).collect()}
    assert rep["a"]["precision"] == 2 / 3 and rep["a"]["recall"] == 2 / 3 and rep["a"]["support"] == 3
    assert rep["c"]["precision"] == 0.0 and rep["c"]["recall"] == 0.0 and rep["c"]["f1_score"] == 0.0
    assert rep["e"]["support"] == 0 and rep["e"]["precision"] == 0.0
    assert rep["accuracy"]["precision"] == 3 / 5 and rep["accuracy"]["support"] == 5
    assert abs(rep["macro avg"]["recall"] - (2 / 3 + 1.0) / 5) < 1e-12
    assert abs(rep["weighted avg"]["recall"] - (2 / 3 * 3 + 1.0 * 1) / 5) < 1e-12


def test_model_beats_the_majority_class(spark, data_dir):
    feed = read_feed(spark, f"{data_dir}/sf0.01/food_feed.parquet")
    features = M.grade_features(catalog(assign_product_ids(feed)))
    run = M.train_grade_model(features)
    valid = M.predict(run.model, run.prepared.where("split = 'validation'"))
    rep = {r["label"]: r for r in M.classification_report(valid).collect()}
    majority = max(rep[g]["support"] for g in GRADES) / rep["accuracy"]["support"]
    assert rep["accuracy"]["precision"] >= majority
    preds = M.predict(run.model, run.prepared.where("role = 'predict'"))
    grades = {r[0] for r in preds.select("predicted_nutriscore_grade").distinct().collect()}
    assert grades <= set(GRADES)
    assert preds.count() == features.where("nutriscore_grade IS NULL").count()


def test_split_is_stable_and_near_the_fraction(spark):
    ids = spark.range(1, 20001).select(F.col("id"))
    a = M.train_validation_split(ids).where("split = 'validation'").count()
    b = M.train_validation_split(ids.repartition(7)).where("split = 'validation'").count()
    assert a == b
    assert abs(a / 20000 - 0.2) <= 3 / 20000 ** 0.5
