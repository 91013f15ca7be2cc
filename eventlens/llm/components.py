"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import checkpointed

# Links in a file of each step's checkpoint.
FILE_LINKS = 20_000


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang neighbours of each node on the least node around it.

    With ``larger_only`` the larger neighbours move, else the smaller ones and the node.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if larger_only:
        both = both.union(links.select(F.col("b").alias("node"), F.col("a").alias("near")))
    least = both.groupBy("node").agg(F.min("near").alias("low")).select("node", F.least("node", "low").alias("low"))
    joined = both.join(least, "node")
    if larger_only:
        moved = joined.filter("near > node").select(F.col("near").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("near").alias("a"), F.col("low").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return moved.filter("a <> b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node of ``links`` is a root or hangs on one by its only link."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(links.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    between = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).filter("ups > 1 or (ups = 1 and least = 0)")
    return between.count() == 0


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a long, b long) but the roots themselves.

    A root is its component's least node. Each step moves links towards lesser nodes, first
    from above, then from below, until every node hangs on its root directly; the number
    of steps grows with the logarithm of the longest chain. Steps are checkpointed to the
    shared checkpoint folder. Links of a node to itself and repeated links are ignored.
    """
    links = checkpointed(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    # A step never has more links than nodes or links before it, so files stay this full or emptier.
    files = links.count() // FILE_LINKS + 1
    # Few links then need few tasks, and those of a single file no shuffle.
    links = links.coalesce(files)
    while not _settled(links):
        links = checkpointed(_towards_least(_towards_least(links, True), False).coalesce(files)).coalesce(files)
    return links.toDF("node", "root")


def joined_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (node, root), as ``components`` gives them, after more ``links`` (a long, b long).

    Only the components that the links join are looked at again, each as a single node.
    """
    ends = links
    for end in ("a", "b"):
        ends = ends.join(roots.toDF(end, f"{end}_root"), end, "left")
    higher = components(ends.select(F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b")))
    moved = roots.join(higher.toDF("root", "higher"), "root", "left").select("node", F.coalesce("higher", "root").alias("root"))
    # Few files, and a short plan for whoever reads the classes several times.
    return checkpointed(moved.union(higher).coalesce((roots.count() + higher.count()) // FILE_LINKS + 1))
