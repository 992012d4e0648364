"""Select the best root-to-leaf paths in reply trees by pointer jumping (iterative self-joins).

Each join doubles the number of ancestors covered per message, so a tree of depth d needs log d
joins. Once every leaf has its path length and score, the branches are ranked and the same ancestor
pointers are used to expand the selected paths into messages. Other paths are never materialized,
and message text is not used.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    nanvl,
    struct,
    when,
    zeroifnull,
)

from specsift.operators.skew import skew_aware_lookup, get_top_n_per_group
from specsift.sources.storage import ScratchTable, write_scratch_table


def message_key(id_column: str = "message_id") -> Column:
    """Build a struct key that identifies a message across all trees. Joins on it are null-safe."""
    return struct("conv_id", col(id_column).alias("message_id"))


def find_best_paths(replies: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on the top ``branches`` paths of each tree.

    Expects ``conv_id``, ``message_id``, ``parent_id`` and ``score``. Returns ``conv_id``, ``branch``
    (1 is best), the path's mean ``score`` and ``length``, ``position`` (0 is the root) and
    ``message_id``. Ties are broken by the longer path, then by the smaller leaf id.

    A message whose parent is null or missing is a root, and a tree may have several. Null and NaN
    scores count as zero. Rows that share an id are deduplicated, keeping the smallest parent and
    score. Messages on or below a cycle never reach a root and are excluded.
    """
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    parent = when(col("parent_id").isNotNull(), message_key("parent_id"))
    edge = struct(parent.alias("ancestor"), score.alias("total"))
    edges = replies.groupBy(message_key().alias("node")).agg(F.min(edge).alias("step"))
    parents = edges.select(
        col("step.ancestor").alias("node"), lit(True).alias("has_reply")
    )
    levels = _build_ancestor_levels(
        edges.join(parents.distinct(), "node", "left").selectExpr(
            "node", "has_reply IS NULL AS is_leaf", "step.*", "1L AS length"
        )
    )
    paths = (
        reduce(DataFrame.unionByName, (level.rows for level in levels))
        .filter("is_leaf AND ancestor IS NULL")
        .selectExpr("node", "node.conv_id", "length", "total / length AS score")
    )
    rank_order = [desc("score"), desc("length"), "node"]
    path_nodes = get_top_n_per_group(
        paths, ["conv_id"], rank_order, branches
    ).selectExpr(
        "struct(place AS branch, score, length) AS path",
        "node",
        "length - 1 AS position",
    )
    for power, level in reversed(list(enumerate(levels[:-1]))):
        path_nodes = _with_ancestors(path_nodes, level.rows, distance=2**power)
    best_paths = write_scratch_table(
        path_nodes.select("node.conv_id", "path.*", "position", "node.message_id")
    )
    for level in levels:
        level.release()
    return best_paths


def _build_ancestor_levels(edges: DataFrame) -> list[ScratchTable]:
    """Build the jump tables, where level k covers up to 2**k messages from each ``node`` upward.

    ``length`` and ``total`` are their count and summed score. ``ancestor`` is the next message above
    them, or null once a root is reached and the node is resolved. A resolved node is carried forward
    only while another node still points to it, so the levels shrink quickly.
    """
    levels = [ScratchTable(edges, climbing=count("ancestor"))]
    unresolved_count = None
    # Each join resolves at least one node, unless only cycles remain.
    while levels[-1].totals["climbing"] not in (0, unresolved_count):
        level = levels[-1].rows
        unresolved_count = levels[-1].totals["climbing"]
        unresolved = level.filter("ancestor IS NOT NULL")
        referenced = level.join(
            unresolved.selectExpr("ancestor AS node").distinct(), "node", "left_semi"
        )
        ancestors = referenced.selectExpr(
            "node AS ancestor", "struct(ancestor, length, total) AS above"
        )
        extended = skew_aware_lookup(
            unresolved, ancestors, ["ancestor"], "left"
        ).select(
            "node",
            "is_leaf",
            "above.ancestor",
            (col("length") + zeroifnull("above.length")).alias("length"),
            (col("total") + zeroifnull("above.total")).alias("total"),
        )
        resolved = referenced.filter("ancestor IS NULL")
        levels.append(
            ScratchTable(extended.unionByName(resolved), climbing=count("ancestor"))
        )
    return levels


def _with_ancestors(
    path_nodes: DataFrame, level: DataFrame, distance: int
) -> DataFrame:
    """Add a row for each path node's ancestor ``distance`` steps up, where one exists."""
    pointers = level.filter(col("ancestor").isNotNull()).select("node", "ancestor")
    current = struct("node", "position")
    ancestor_position = col("position") - distance
    ancestor = struct(
        col("ancestor").alias("node"), ancestor_position.alias("position")
    )
    expanded = when(col("position") >= distance, array(current, ancestor)).otherwise(
        array(current)
    )
    return path_nodes.join(pointers, "node", "left").select("path", inline(expanded))
