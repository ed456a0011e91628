"""Vectors, pages, addresses and source mixes against brute force. All rows are made up."""

import numpy as np
from pyspark.sql import functions as F

from larder.llm.html_text import extract_text, split_blocks
from larder.llm.mixing import in_training_order, mix_sources
from larder.llm.topk import top_k
from larder.llm.url_filter import judge_urls


def test_top_k_matches_all_scores(spark):
    rng = np.random.default_rng(0)
    vectors = {i: rng.integers(-3, 4, 6) / 4 for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 330)}  # ties
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    odd = [(400, None), (401, [float("nan")] * 6), (402, [1.0, None]), (500, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in top_k(df, F.col("vec_id") % 50 == 0, k=5, scale=1024).collect())
    vectors[500] = np.zeros(6)
    ids, matrix = np.array(list(vectors)), np.floor(1024 * np.stack(list(vectors.values()))).astype(int)
    expected = []
    for q in range(0, 501, 50):
        if q in vectors:
            scores = matrix @ matrix[list(ids).index(q)]
            best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
            expected += [(q, n + 1, int(ids[i]), int(scores[i])) for n, i in enumerate(best)]
    assert got == sorted(expected)
    assert top_k(df.limit(0), F.lit(True)).count() == 0


def test_sources_meet_their_targets(spark):
    rows = [(i, "w " * (i % 9), f"s{i % 3}" if i % 7 else None) for i in range(2000)] + [(5000, None, "s0"), (5001, "x", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(docs).toPandas()
    assert len(mix) == len(rows) and (mix.taken <= 3 * mix["size"]).all()
    by_source = mix.groupby(mix.source.fillna("null")).agg({"source_size": "first", "target": "first", "taken": "sum"})
    assert abs(by_source.target.sum() - mix["size"].sum()) < 1e-6 * mix["size"].sum()
    assert (abs(by_source.taken - by_source.target) <= 1).all() and by_source.target["tiny"] == 3
    # In code point order with null last the weights are 5, 2, 1, 5, 2; 'tiny' stops at its limit.
    free = by_source.target[["s0", "s1", "s2", "null"]] / [5, 2, 1, 2]
    assert free[by_source.target < 3 * by_source.source_size].std() < 1e-6
    uses = in_training_order(docs).groupBy("doc_id").count()
    assert uses.agg(F.max("count")).first()[0] <= 3
    assert mix_sources(docs.limit(0)).count() == 0


def test_rules_come_before_the_classifier(spark):
    urls = ["http://a.EXAMPLE.org/es/1", "https://example.org/en/12?x#y", "http://example.org/en/2", "http://x.com/fr/1",
            "ftp://x.com/de/1/a", "no address", None, "http://notexample.org", "http://x.com/fr"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: tuple(r)[1:5] for r in judge_urls(pages).collect()}
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[1] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert got[2][2:] == ("org/", "allow") and got[3][2:] == ("com/fr/", "allow") and got[4][2:] == ("com/de/", "block")
    assert got[5][:3] == got[6][:3] == ("", "", None) and got[8][2] is None
    assert judge_urls(pages.limit(0)).count() == 0


def test_article_text_without_the_rest_of_the_page(spark):
    def page(i):
        return (f"<html><head><title>t</title><script>x('</p>')</script></head><body><nav><ul><li>menu {i}</li></ul></nav>"
                f"<article><h1>Head {i}</h1><p>First &amp;  line<br>of {i}.<p>Second <b>line</b></p></article>"
                f"<div class='comments'><p>nice {i}</p></div><footer>end</footer></body></html>")
    rows = [(i, "u", page(i)) for i in range(80)] + [(80, None, None), (81, "u", "")]
    got = {r["page_id"]: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(80):
        assert got[i]["text"] == f"Head {i}\nFirst & line of {i}.\nSecond line" and got[i]["n_chars"] == len(got[i]["text"])
    assert got[80]["text"] == got[81]["text"] == ""
    assert split_blocks("a < b <p>c") == [((), "a < b"), (("p",), "c")]
