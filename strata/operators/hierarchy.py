"""Parent-child hierarchies walked with frontier joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def walk_hierarchy(nodes: DataFrame, id_col: str, parent_col: str, max_depth: int = 100) -> DataFrame:
    """Depth of each node (roots at 1) and its root, walking down one level per round.

    Roots are nodes whose parent is NULL or not a node.  A node reached twice
    (a cycle) keeps its first depth; nodes never reached from a root (pure
    cycles) are left out.  Each round is checkpointed, so lineage stays short.
    A hierarchy deeper than ``max_depth`` raises rather than being cut off.
    """
    checkpoint_root(nodes.sparkSession)
    edges = nodes.select(F.col(id_col).alias("_child"), F.col(parent_col).alias("_parent"))
    ids = nodes.select(F.col(id_col).alias("_parent")).distinct()
    roots = edges.join(ids, "_parent", "left_anti").select(F.col("_child").alias(id_col))
    level = roots.select(id_col, F.col(id_col).alias("root"), F.lit(1).alias("depth")).checkpoint()
    seen = level
    frontier = level
    for depth in range(2, max_depth + 1):
        nxt = (frontier.join(edges, frontier[id_col] == edges._parent)
               .select(F.col("_child").alias(id_col), "root", F.lit(depth).alias("depth"))
               .join(seen.select(id_col), id_col, "left_anti").dropDuplicates([id_col]).checkpoint())
        if nxt.limit(1).count() == 0:
            return seen
        seen = seen.unionByName(nxt).checkpoint()
        frontier = nxt
    deeper = frontier.join(edges, frontier[id_col] == edges._parent).join(
        seen.select(F.col(id_col).alias("_child")), "_child", "left_anti")
    if deeper.limit(1).count():
        raise RuntimeError(f"hierarchy is deeper than {max_depth} levels")
    return seen
