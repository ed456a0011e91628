"""Judge web addresses: rules first, then a classifier for what no rule decides.

The classifier is a logistic regression on hashed character n-grams of host and path. It
learns from a small table of labelled addresses.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import stored

FEATURES = 1 << 14
NGRAMS = (3, 4, 5)
MAX_LABELLED = 4096


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, where the path starts as given:
    ``Rule("block", "example.org/es/")``. Without a path the address ends in ``/``."""
    verdict: str
    address: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, start = self.address.partition("/")
        return (F.endswith(F.concat(F.lit("."), host), F.lit(f".{name}"))
                & F.startswith(path, F.lit(f"/{start}" if start else "")))


RULES = (Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "example.org/en/1"),
         Rule("allow", "com/fr/"), Rule("block", "com/de/"))


def with_host_and_path(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both empty without a ``://``."""
    rest = F.when(F.instr(url_col, "://") > 0, F.expr(f"substring(`{url_col}`, instr(`{url_col}`, '://') + 3)"))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return urls.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def with_rule(urls: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``rule`` and ``ruling``: address and verdict of the longest rule that fits, or null."""
    rule, ruling = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.address)):
        fits = r.fits(F.col("host"), F.col("path"))
        rule = F.when(fits, F.lit(r.address)).otherwise(rule)
        ruling = F.when(fits, F.lit(r.verdict)).otherwise(ruling)
    return urls.withColumns({"rule": rule, "ruling": ruling})


def _ngrams(text: Column, prefix: str) -> list[Column]:
    """Character n-grams of a text marked at both ends, each told from those of other parts."""
    marked = F.concat(F.lit("^"), text, F.lit("$"))
    return [F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - n + 1, F.lit(1))),
                        lambda i, n=n: F.concat(F.lit(prefix), F.substring(marked, i, F.lit(n)))) for n in NGRAMS]


def with_ngrams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("ngrams", F.concat(*_ngrams(F.col("host"), "h"), *_ngrams(F.col("path"), "p")))


def train(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> PipelineModel | None:
    """Fit the classifier on rows of ``host``, ``path`` and ``ruling`` (allow or block).

    At most ``max_labelled`` different addresses are used, those with the smallest hashes.
    Returns None if the rows do not show both verdicts."""
    rows = labelled.where("ruling IN ('allow', 'block')").groupBy("host", "path").agg(F.max("ruling").alias("ruling"))
    rows = rows.orderBy(F.xxhash64("host", "path"), "host", "path").limit(max_labelled)
    rows = stored(with_ngrams(rows).select("ngrams", (F.col("ruling") == "block").cast("double").alias("label")))
    if rows.select("label").distinct().count() < 2:
        return None
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="ngrams", outputCol="features")
    model = LogisticRegression(regParam=1e-3, maxIter=50, standardization=False).fit(hashing.transform(rows))
    return PipelineModel([hashing, model])


def judge_urls(pages: DataFrame, labelled: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for every row,
    and ``block_probability`` by the classifier.

    ``labelled`` holds addresses (``url``) with a ``ruling``; by default the classifier learns
    from the addresses in ``pages`` that a rule decides. If it has nothing to learn from, it
    allows. A null address, or one without ``://``, has an empty host and path and is judged
    like any other. Repeated rows are judged alike; other columns are ignored.
    """
    parts = with_rule(with_host_and_path(
        pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))), rules)
    model = train(parts if labelled is None else with_host_and_path(labelled.select("url", "ruling")))
    if model is None:
        scored = parts.withColumn("block_probability", F.lit(0.0))
    else:
        scored = model.transform(with_ngrams(parts)).withColumn(
            "block_probability", vector_to_array("probability")[1])
    guess = F.when(F.col("block_probability") > 0.5, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruling", guess).alias("verdict"),
                         "block_probability")


def url_verdicts(spark, sf_dir: str) -> DataFrame:
    """Judge the address of every page."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
