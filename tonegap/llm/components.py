"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonegap.sinks.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for every node of ``links`` but that smallest.

    ``links`` has two columns of nodes, ``a`` and ``b``.  Each pass links the
    larger neighbours of a node to its smallest neighbour, and then the smaller
    ones, until every component is a star.  Paths shrink by a constant factor a
    pass, so few passes are needed.  Each pass is written and reread; nothing
    but its row count and a checksum reaches the Spark driver.
    """
    stars = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b"), "links")
    seen = None
    while True:
        both = stars.select(F.col("a").alias("u"), F.col("b").alias("v")).union(stars.select("b", "a"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select("b", "m").union(least)
        stars = materialize(small.toDF("a", "b").distinct(), "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return stars.toDF("node", "component")
        seen = now
