"""Format reply trees as training conversations with a loss mask, and parse them back.

A conversation is ``<s>``, then ``<|role|>role<|text|>text<|end|>`` for each turn, then ``</s>``.
A control string inside a role or text is escaped by inserting a backslash after its first
character, in addition to any already there. This prevents text from injecting a turn, is
reversible, and leaves all other text unchanged.

Path selection uses a content hash in place of each role and text. The texts themselves are
shuffled once, grouped by tree. Only trees too large for one row are joined turn by turn instead.
"""

import re
from collections.abc import Iterable, Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.llm.batches import configure_small_batches
from cardhouse.llm.reply_trees import best_paths, link_turns
from cardhouse.operators.joins import lookup_join, salted_join
from cardhouse.runtime import materialize, materialize_and_release

BEGIN = "<s>"
ROLE = "<|role|>"
TEXT = "<|text|>"
END_TURN = "<|end|>"
END = "</s>"
# The template's own markers, plus others that common tokenizers treat as special tokens.
CONTROL_STRINGS = (
    BEGIN,
    ROLE,
    TEXT,
    END_TURN,
    END,
    "[INST]",
    "[/INST]",
    "<|endoftext|>",
)


def _build_control_pattern(infix: str) -> str:
    """Build a regex that matches ``infix`` right after the first character of a control string."""
    return "|".join(
        rf"(?<={re.escape(token[0])}){infix}(?=\\*{re.escape(token[1:])})"
        for token in CONTROL_STRINGS
    )


_ESCAPE_POSITION_PATTERN = _build_control_pattern("")
_ESCAPE_PATTERN = re.compile(_build_control_pattern(r"\\"))


def format_reply_trees(
    messages: DataFrame,
    branches: int = 1,
    trained_role: str = "assistant",
    row_turns: int = 1_024,
) -> DataFrame:
    """Format the best paths as ``tree_id``, ``branch``, ``part``, ``formatted`` and ``loss_spans``.

    Each span gives the ``start`` and exclusive ``end`` of a ``trained_role`` text, as code point
    offsets within its row. A null role or text is treated as empty.

    Args:
        messages, branches: See ``reply_trees.best_paths``.
        row_turns: The maximum number of turns per row. A conversation that fits is a single row,
            part 0. A longer one is split into parts that are built by different tasks. The final
            part is flagged with ``is_last``.
    """
    hashed = _with_content_id(messages)
    return _format_paths(hashed, hashed, branches, trained_role, row_turns)


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", row_turns: int = 1_024
) -> DataFrame:
    """Like ``format_reply_trees``, for the linear trees built by ``reply_trees.link_turns``."""
    hashed = _with_content_id(turns).withColumn("tree_id", F.col("conv_id"))
    return _format_paths(
        link_turns(hashed, ["content_id"]), hashed, 1, trained_role, row_turns
    )


def _with_content_id(df: DataFrame) -> DataFrame:
    return configure_small_batches(df).withColumn(
        "content_id", F.xxhash64(*_role_and_text())
    )


def _role_and_text() -> list[Column]:
    return [F.coalesce(name, F.lit("")) for name in ("role", "text")]


def _format_paths(
    links: DataFrame, texts: DataFrame, branches: int, trained_role: str, row_turns: int
) -> DataFrame:
    """Select paths from ``links``, look up their ``texts`` by ``content_id``, and format them."""
    tree_key = F.struct("tree_id").alias(
        "tree"
    )  # The struct makes the join key null-safe.
    select_paths = partial(best_paths, links, branches, ["content_id"])
    paths = (
        materialize_and_release(links.sparkSession, select_paths)
        .select(tree_key, "*")
        .drop("tree_id")
    )
    turns = texts.select(
        tree_key, "content_id", _render_turn(trained_role).alias("turn")
    )
    large_trees = materialize(
        turns.groupBy("tree").count().filter(F.col("count") > row_turns)
    )

    def join_large_trees(how: str) -> tuple[DataFrame, DataFrame]:
        join = partial(lookup_join, stored=large_trees, on=["tree"], how=how)
        return join(paths, by=["position"]), join(turns, by=["content_id"])

    small_tree_rows = _collect_turns_by_tree(*join_large_trees("left_anti"))
    large_tree_rows = _collect_turns_in_parts(*join_large_trees("left_semi"), row_turns)
    prefix = F.when(F.col("part") == 0, BEGIN).otherwise("")
    suffix = F.when(F.col("is_last"), END).otherwise("")
    return small_tree_rows.unionByName(large_tree_rows).select(
        "tree.tree_id",
        "branch",
        "part",
        "is_last",
        F.concat(prefix, F.array_join("turns.marked", ""), suffix).alias("formatted"),
        _compute_loss_spans(F.col("turns"), F.length(prefix)).alias("loss_spans"),
    )


def _collect_turns_by_tree(paths: DataFrame, turns: DataFrame) -> DataFrame:
    """Collect each path's ``turns`` into one row via a per-tree lookup map. Trees must be small."""
    entries = F.collect_set(F.struct("content_id", "turn"))
    turn_maps = turns.groupBy("tree").agg(F.map_from_entries(entries).alias("turn_of"))
    path_turns = F.transform(
        "ids", lambda content_id: F.col("turn_of")[content_id]
    ).alias("turns")
    return (
        paths.groupBy("tree", "branch")
        .agg(_collect_ordered("content_id").alias("ids"))
        .join(turn_maps, "tree")
        .select(
            "tree",
            "branch",
            F.expr("0L AS part"),
            F.expr("true AS is_last"),
            path_turns,
        )
    )


def _collect_turns_in_parts(
    paths: DataFrame, turns: DataFrame, row_turns: int
) -> DataFrame:
    """Collect each path's ``turns`` in parts, salting to spread even one tree across all tasks."""
    return (
        salted_join(paths, turns.distinct(), ["tree", "content_id"], by=["position"])
        .groupBy("tree", "branch", F.expr(f"position DIV {row_turns}").alias("part"))
        .agg(
            F.bool_or("is_leaf").alias("is_last"),
            _collect_ordered("turn").alias("turns"),
        )
    )


def _collect_ordered(col_name: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("position", col_name)))[col_name]


def _render_turn(trained_role: str) -> Column:
    """Render a turn. ``trained`` is the escaped text's length for ``trained_role``, else null."""
    role, text = _role_and_text()
    body = _escape_control_strings(text)
    return F.struct(
        F.concat(
            F.lit(ROLE),
            _escape_control_strings(role),
            F.lit(TEXT),
            body,
            F.lit(END_TURN),
        ).alias("marked"),
        F.when(role == trained_role, F.length(body)).alias("trained"),
    )


def _compute_loss_spans(turns: Column, start_offset: Column) -> Column:
    """Compute the loss spans of rendered turns that begin at ``start_offset``."""

    def add_turn(acc: Column, turn: Column) -> Column:
        offset = acc["reached"] + F.length(turn["marked"])
        end = offset - len(END_TURN)
        span = F.struct((end - turn["trained"]).alias("start"), end.alias("end"))
        appended = F.when(
            turn["trained"].isNotNull(), F.array_append(acc["spans"], span)
        )
        return F.struct(
            offset.alias("reached"), F.coalesce(appended, acc["spans"]).alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    initial = F.struct(
        start_offset.cast("long").alias("reached"), empty_spans.alias("spans")
    )
    return F.aggregate(turns, initial, add_turn)["spans"]


def _escape_control_strings(text: Column) -> Column:
    may_need_escape = reduce(
        or_, map(text.contains, sorted({token[0] for token in CONTROL_STRINGS}))
    )
    return F.when(
        may_need_escape, F.regexp_replace(text, _ESCAPE_POSITION_PATTERN, r"\\")
    ).otherwise(text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted row into the original role and text of each turn."""
    turns = formatted.removeprefix(BEGIN).split(END_TURN)[:-1]
    return [
        tuple(map(_unescape_control_strings, turn.removeprefix(ROLE).split(TEXT)))
        for turn in turns
    ]


def extract_loss_text(formatted: str, loss_spans: Iterable[Mapping[str, int]]) -> str:
    """Return the unescaped text covered by a formatted row's loss mask."""
    return "".join(
        _unescape_control_strings(formatted[span["start"] : span["end"]])
        for span in loss_spans
    )


def _unescape_control_strings(text: str) -> str:
    return _ESCAPE_PATTERN.sub("", text) if "\\" in text else text
