"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns ``a`` and ``b``): ``node``, ``root``.

    In each round a node points to its first neighbour and links are redrawn between the nodes
    pointed at, until none are left. "First" means smallest in odd rounds, which folds stars at
    once, and smallest hash in even rounds, which halves chains. Two nodes have the same root only
    if links connect them. Each round is checkpointed, so a lost executor costs one round.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.select("a", "b").filter("a <> b")
    edges = edges.union(edges.select("b", "a")).distinct().checkpoint(eager=True)
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    turn = 0
    while not edges.isEmpty():
        turn += 1
        rank = (lambda c: F.xxhash64(c, F.lit(turn))) if turn % 2 == 0 else (lambda c: c)
        first = F.min(F.struct(rank(F.col("b")).alias("rank"), F.col("b").alias("node")))
        own = F.struct(rank(F.col("a")).alias("rank"), F.col("a").alias("node"))
        target = edges.groupBy("a").agg(first.alias("f")).select("a", F.least("f", own)["node"].alias("to"))
        target = target.checkpoint(eager=True)
        moved = edges.join(target, "a").select(F.col("to").alias("x"), F.col("b").alias("a")).join(target, "a")
        edges = moved.filter("x <> to").select(F.col("x").alias("a"), F.col("to").alias("b")).distinct()
        edges = edges.checkpoint(eager=True)
        roots = (
            roots.join(target, roots["root"] == target["a"], "left")
            .select("node", F.coalesce("to", "root").alias("root"))
            .checkpoint(eager=True)
        )
    return roots
