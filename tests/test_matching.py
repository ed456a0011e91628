"""Groups of equal products against a plain union of links, and components of long chains. All rows
are made up for the tests."""

import random
import re
import unicodedata
from collections import Counter, defaultdict

from larder.operators.components import connected_components
from larder.operators.matching import same_products
from larder.plans import jobs


def union(nodes, links) -> dict:
    """The smallest node of each node's component."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            root[n] = root[root[n]]
            n = root[n]
        return n
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(0)
    chain = list(range(1, 200))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), *[(500, 500 + i) for i in range(1, 90)], (900, 900), (700, 701), (701, 700), (700, 701)]
    links += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(190)]
    got = connected_components(spark.createDataFrame([*links, (None, 3), (5, None)], "a long, b long")).collect()
    expected = union({n for link in links for n in link}, links)
    assert sorted(map(tuple, got)) == sorted((n, r) for n, r in expected.items() if n != r)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def grouped(rows) -> dict:
    first, links = {}, []
    for i, code, name, brands in rows:
        name = re.sub(r"[\W_]+", "", unicodedata.normalize("NFC", name or "").lower())
        keys = [("code", code)] if code is not None else []
        for key in [*keys, *[(name, b) for b in brands or [] if name and b]]:
            links.append((i, first.setdefault(key, i)))
    return union([r[0] for r in rows], links)


def test_products_are_linked_by_code_and_by_name_with_brand(spark):
    rows = [(1, "01", "_Crème  BIO_", ["acme"]), (2, "02", "crème bio", ["zed", "acme"]), (3, "03", "Creme bio", ["acme"]),
            (4, "1", None, ["acme"]), (5, "02", "Other", []), (6, None, "???", ["acme"]), (7, None, "!", ["acme"]),
            (8, None, "OTHER", None), (9, None, "crème bio", ["", "new"]), (10, None, "Creme, bio", ["", "acme"])]
    products = spark.createDataFrame(rows, "id long, code string, product_name string, brands_tags array<string>")
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in same_products(products).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 5: (1, 3), 3: (3, 2), 10: (3, 2), **{i: (i, 1) for i in (4, 6, 7, 8, 9)}}


def test_groups_of_the_feed_match_a_plain_union(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        brands = defaultdict(list)
        for r in jobs.build_brands_infos(spark, f"{data_dir}/{folder}").collect():
            brands[r["id"]].append(r["brands_tags"])
        infos = jobs.build_product_infos(spark, f"{data_dir}/{folder}").collect()
        expected = grouped([(r["id"], r["code"], r["product_name"], brands[r["id"]]) for r in infos])
        sizes = Counter(expected.values())
        got = jobs.link_same_products(spark, f"{data_dir}/{folder}").collect()
        assert sorted(map(tuple, got)) == sorted((i, g, sizes[g]) for i, g in expected.items())
        assert max(sizes.values()) > 1
