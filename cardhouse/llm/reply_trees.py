"""Select the top-scoring root-to-leaf paths in reply trees using pointer-doubling self-joins.

Messages have ``tree_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``. The
joins carry only ids and running totals, so a tree of depth d takes about 2 log2(d) joins on narrow
rows. Message content is joined once, to the selected paths.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardhouse.operators.joins import salted_join
from cardhouse.runtime import materialize

_BLOCK_TURNS = 4_096
_CONTENT = ("role", "text")


def link_turns(turns: DataFrame, content: Sequence[str] = _CONTENT) -> DataFrame:
    """Convert conversation turns into messages, each with the previous turn as its parent.

    Input rows have ``conv_id``, ``turn``, ``role`` and ``text``. All rows are kept, including
    duplicates. Null turns sort last, and ties are broken deterministically by role and text. Rows
    with a null ``conv_id`` form one conversation. Turns are numbered in blocks, so no single task
    has to sort a very long conversation.

    Args:
        content: Columns to copy from each turn to its message.
    """
    block = F.struct("conv_id", F.expr(f"turn DIV {_BLOCK_TURNS} AS number")).alias(
        "block"
    )
    # Sort by a text prefix and hash so queries that select only ids don't shuffle the full text.
    tiebreaker = F.struct("role", F.substring("text", 1, 16), F.xxhash64("text")).alias(
        "stand_in"
    )
    rows = turns.select(block, "turn", tiebreaker, F.struct(*content).alias("content"))
    conv_window = Window.partitionBy("block.conv_id").orderBy(
        F.asc_nulls_last("block.number")
    )
    block_offset = (F.sum("count").over(conv_window) - F.col("count")).alias("before")
    offsets = rows.groupBy("block").count().select("block", block_offset)
    block_window = Window.partitionBy("block").orderBy(
        F.asc_nulls_last("turn"), "stand_in"
    )
    position = F.col("before") + F.row_number().over(block_window)
    return rows.join(offsets.hint("shuffle_hash"), "block").select(
        F.col("block.conv_id").alias("tree_id"),
        position.alias("message_id"),
        F.when(position > 1, position - 1).alias("parent_id"),
        F.lit(0.0).alias("score"),
        "content.*",
    )


def best_paths(
    messages: DataFrame, branches: int = 1, content: Sequence[str] = _CONTENT
) -> DataFrame:
    """Return the turns on each tree's top paths: ``tree_id``, ``branch``, ``position`` and content.

    Branches are ranked from 1 by descending mean message score, then descending length, then leaf
    id. Positions start from 0 at the root, and ``is_leaf`` marks the last turn.

    A null score is treated as 0, and a null ``tree_id`` or ``message_id`` is a valid id. A message
    whose parent is null or missing is a root. Rows with the same id are deduplicated by keeping the
    maximum (parent, score, content). Replies that lead into a cycle have no root and are excluded.

    Args:
        branches: Number of paths to keep per tree.
        content: Columns to copy from each message to its turn.
    """
    rows = messages.select(
        _node_key("message_id").alias("node"),
        F.when(F.col("parent_id").isNotNull(), _node_key("parent_id")).alias("up"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"),
        F.struct(*content).alias("content"),
    )
    max_row = F.max(F.struct("up", "score", "content")).alias("row")
    nodes = materialize(rows.groupBy("node").agg(max_row).select("node", "row.*"))
    levels = _build_ancestor_levels(
        nodes.selectExpr("node", "up", "score", "1L AS depth")
    )
    parents = levels[0].select(F.col("up").alias("node")).distinct()
    leaves = levels[-1].filter("up IS NULL").join(parents, "node", "left_anti")
    rank_window = Window.partitionBy("node.tree_id").orderBy(
        F.desc(F.col("score") / F.col("depth")), F.desc("depth"), "node.message_id"
    )
    top_leaves = leaves.select(
        "node",
        F.row_number().over(rank_window).alias("branch"),
        (F.col("depth") - 1).alias("position"),
        F.lit(True).alias("is_leaf"),
    ).filter(F.col("branch") <= branches)
    return (
        _with_ancestors(top_leaves, levels[:-1])
        .join(nodes, "node")
        .select("node.tree_id", "branch", "position", "is_leaf", "content.*")
    )


def _node_key(id_col: str) -> Column:
    return F.struct("tree_id", F.col(id_col).alias("message_id"))


def _build_ancestor_levels(edges: DataFrame) -> list[DataFrame]:
    """Build binary lifting tables, where ``up`` at level k is each node's 2**k-th ancestor.

    ``score`` and ``depth`` are summed over the nodes traversed, and ``up`` is null past the root.
    Iteration stops when all nodes reach a root or a step makes no progress.
    """
    levels, prev_pending = [edges], None
    while (n_pending := levels[-1].filter("up IS NOT NULL").count()) not in (
        0,
        prev_pending,
    ):
        level, prev_pending = levels[-1], n_pending
        ancestors = level.select(
            F.col("node").alias("up"), F.struct(*level.columns).alias("above")
        )
        advanced = salted_join(
            level.filter("up IS NOT NULL"), ancestors, ["up"], by=["node"], how="left"
        )
        advanced = advanced.selectExpr(
            "node",
            "above.up AS up",
            "score + coalesce(above.score, 0) AS score",
            "depth + coalesce(above.depth, 0) AS depth",
        )
        levels.append(materialize(level.filter("up IS NULL").unionByName(advanced)))
    return levels


def _with_ancestors(path_nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Expand leaves into full root-to-leaf paths, applying the longest jumps first."""
    for power, level in reversed(list(enumerate(levels))):
        node_cols = "node, position, is_leaf"
        stack_expr = f"stack(2, {node_cols}, up, position - {1 << power}, false) AS ({node_cols})"
        jumps = level.filter("up IS NOT NULL").select("node", "up")
        path_nodes = path_nodes.join(jumps, "node", "left").selectExpr(
            "branch", stack_expr
        )
        path_nodes = path_nodes.filter("position >= 0")
    return path_nodes
