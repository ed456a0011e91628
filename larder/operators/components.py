"""Connected components of a graph given as links, however large a component is.

In every round each node hands the smallest node it knows to its larger neighbours, and then to its
smaller ones. Links get shorter each time, until every node is linked with the smallest of its
component and with nothing else. The number of rounds grows with the logarithm of the number of
nodes, not with the length of a chain, and the links never become more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import checkpoint_root


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` (``a``, ``b``) with ``root``, the smallest of ``a`` and all that it is linked with.

    The roots are stored first: Spark splits the links of a node that has very many of them only if
    neither side of the join is still being aggregated."""
    roots = links.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).checkpoint()
    return links.join(roots, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node with a smaller one in its component; ``root`` is the smallest.

    ``links`` holds integer nodes ``a`` and ``b`` in any direction. Repeated links, links of a node
    with itself and nulls change nothing.
    """
    checkpoint_root(links.sparkSession)
    # Links point from the larger node to the smaller one.
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Done when every node but the roots has one link, and that with a root.
        smaller = F.count_if(F.col("b") < F.col("a"))
        if both.groupBy("a").agg(smaller.alias("up"), F.count("*").alias("all")).where("up > 1 OR up = 1 AND all > 1").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct().checkpoint()
        links = (_to_smallest(links).select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
                 .where("a != b").distinct().checkpoint())
