"""Connected components of a graph given as a table of links.

Every round each node takes the smallest node among itself and its neighbours,
and its links are moved there: first from a node to its larger neighbours, then
to its smaller ones.  Long chains shrink to stars in a few rounds, and the
number of links never grows.  Minima are combined before the shuffle, so a node
with very many links is no burden to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import materialize


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Move the links of each node ``a`` to its smallest neighbour.  ``links``
    has ``a`` > ``b``; ``larger`` moves those to larger neighbours."""
    if larger:
        both = links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # of a link a > b, the node b moves its larger neighbour a to b's own smallest
        moved = links.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        joined = links.join(least, "a")
        moved = joined.select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l")).select("l.a", "l.b")
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: ``node`` and
    ``component``, the smallest node that can be reached.

    ``links`` has two columns of numbers, in any direction; links with a null
    end and from a node to itself are left out.  No links give no rows.
    """
    a, b = (F.col(c) for c in links.columns)
    links = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .where(a.isNotNull() & b.isNotNull()).where("a > b").distinct(), "links")
    while True:
        moved = materialize(_to_smallest(_to_smallest(links, True), False), "links")
        # a star forest is reached when no node has two smaller neighbours or a way on
        way_on = moved.join(moved.select(F.col("a").alias("b")), "b", "left_semi")
        several = moved.groupBy("a").count().where("count > 1")
        links = moved
        if way_on.isEmpty() and several.isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
