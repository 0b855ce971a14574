"""Connected components over DataFrame edge lists.

Alternates two contractions until no edge changes: a *large star* hangs every
larger neighbour of a vertex on the smallest vertex it sees, a *small star*
does the same for its smaller neighbours.  Components end as stars around
their smallest id.  Distances shrink geometrically, so a chain of n vertices
needs about log(n) rounds, and the loop has no round limit: it ends only when
the edges stand still.

Each round is grouped minima and joins, all distributed; the driver sees one
count and one checksum.  Edges are checkpointed every round, so a lost
executor recomputes at most one round.  Vertex ids may be any orderable type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadfeed.session import work_root


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    smallest = both.groupBy("hi").agg(F.min("lo").alias("near"))
    return (
        both.join(smallest, "hi")
        .where(F.col("lo") > F.col("hi"))
        .select(F.col("lo").alias("hi"), F.least("hi", "near").alias("lo"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("hi").agg(F.min("lo").alias("near"))
    moved = links.join(smallest, "hi").where(F.col("lo") != F.col("near"))
    return smallest.select("hi", F.col("near").alias("lo")).unionByName(
        moved.select(F.col("lo").alias("hi"), F.col("near").alias("lo"))
    ).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` (no
    direction; loops and nulls are ignored).  Returns ``id, component``.
    """
    work_root(vertices.sparkSession)
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
        .checkpoint()
    )
    before, now = None, _state(links)
    while now != before and now[0]:
        links = _small_star(_large_star(links)).checkpoint()
        before, now = now, _state(links)
    return (
        vertices.select("id").distinct()
        .join(links.withColumnRenamed("hi", "id"), "id", "left")
        .select("id", F.coalesce("lo", "id").alias("component"))
    )
