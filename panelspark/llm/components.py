"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: columns ``id`` and ``component``.

    ``links`` has two columns of ids.  Rounds of two steps replace links by
    links to smaller ids: first each id's larger neighbours are linked to its
    smallest neighbour, then its smaller ones are.  When nothing changes, every
    component is a star around its smallest id.  A round needs only minima by
    id and joins, so a component of any size spreads over all tasks; the number
    of rounds grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    edges = stored(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        edges = stored(smaller.union(least).distinct(), "links")
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
