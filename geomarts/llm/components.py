"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.storage import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest node among them.

    The large star moves only neighbours above the node, the small star only those below it.
    Both keep the components as they are.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = both.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
    return moved.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every link goes straight to the smallest node of its component."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("hangs")), F.struct(F.col("b").alias("node"), F.lit(0).alias("hangs")))).alias("end"))
    nodes = ends.groupBy("end.node").agg(F.sum("end.hangs").alias("hangs"), F.count("*").alias("n"))
    return nodes.where("hangs > 1 or (hangs = 1 and n > 1)").count() == 0


def stars(links: DataFrame) -> DataFrame:
    """(a, b) for every node a of ``links`` (a, b) but the smallest of its component, which is b.

    They are links themselves: together with new ones, they stand for all links so far.
    """
    now = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    while not _settled(now):
        now = stored(_star(_star(now, True), False), "links")
    return now


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it is linked with.

    Nodes are integers. Each pass halves the distance to the smallest node at least, so the
    number of passes grows with the logarithm of the longest chain. Nodes without a link are
    not returned; null ends and links of a node with itself are ignored.
    """
    now = stars(links)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
