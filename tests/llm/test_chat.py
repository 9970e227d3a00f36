"""All chat turns in this module are synthetic test data."""

import random
from collections import defaultdict

from cardhouse.llm.chat import (
    CONTROL_STRINGS,
    format_conversations,
    format_reply_trees,
    extract_loss_text,
    parse_turns,
)
from cardhouse.llm.reply_trees import best_paths, link_turns
from cardhouse.operators.joins import MAX_BROADCAST_ROWS
from tests.llm.support import to_sorted_rows, with_conflicting_columns

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, score double, role string, text string"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_paths(messages, branches):
    for tree_id in {message[0] for message in messages}:
        nodes = {message[1]: message for message in messages if message[0] == tree_id}
        paths = []
        for leaf in nodes.keys() - {message[2] for message in nodes.values()}:
            path = [nodes[leaf]]
            while path[0][2] in nodes:
                path.insert(0, nodes[path[0][2]])
            paths.append(
                (-sum(m[3] or 0 for m in path) / len(path), -len(path), leaf, path)
            )
        for branch, (*_, path) in enumerate(sorted(paths)[:branches], 1):
            yield from (
                (tree_id, branch, n, m is path[-1], *m[4:]) for n, m in enumerate(path)
            )


def test_best_paths_match_brute_force(spark):
    rng, messages = random.Random(1), []
    parent_fns = {
        1: lambda n: n - 1,
        2: lambda n: 0,
        3: rng.randrange,
        None: lambda n: n - 2,
    }
    for tree_id, get_parent in parent_fns.items():
        for n in range(19):
            score = rng.choice([None, 0.0, 1.0, 2.0])
            messages.append(
                (
                    tree_id,
                    n,
                    get_parent(n) if n else None,
                    score,
                    "user",
                    f"{tree_id}/{n}",
                )
            )
    cycle = [
        (9, 0, 1, 1.0, "user", "a"),
        (9, 1, 0, 1.0, "user", "b"),
        (9, 2, 1, 1.0, "user", "c"),
    ]
    messages_df = with_conflicting_columns(
        spark.createDataFrame(messages + messages[:5] + cycle, MESSAGE_SCHEMA)
    )
    assert to_sorted_rows(best_paths(messages_df, branches=3)) == to_sorted_rows(
        brute_force_paths(messages, 3)
    )


def test_turns_and_loss_text_round_trip(spark):
    rng = random.Random(2)
    fragments = [
        *CONTROL_STRINGS,
        "<\\/s>",
        "[\\\\INST]",
        "<|end|",
        "<",
        "\\",
        "\n",
        "😀",
        "é",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(90)]
    turns = [
        (*divmod(n, 3), ("user", "assistant", t)[n % 3], t) for n, t in enumerate(texts)
    ]
    turns += [(None, 0, None, None), (None, 1, "assistant", None)]
    turns += [(None, 2, "assistant", "é" * 10**5)]
    turns += [
        (50, 0, "assistant", "a"),
        (50, 0, "assistant", "a"),
        (50, 0, "user", "b"),
    ]
    turns += [(50, None, "user", "last")]
    turns += [(51, 3_000 * n, "assistant", str(n)) for n in range(-3, 8)]
    turns_df = with_conflicting_columns(spark.createDataFrame(turns[::-1], TURN_SCHEMA))
    rows = (
        format_reply_trees(link_turns(turns_df), row_turns=4).orderBy("part").collect()
    )
    assert len(rows) == 35
    assert to_sorted_rows(
        format_conversations(turns_df, row_turns=4)
    ) == to_sorted_rows(rows)
    for conv_id in {turn[0] for turn in turns}:
        expected_turns = [
            (role or "", text or "") for conv, _, role, text in turns if conv == conv_id
        ]
        parts = [row for row in rows if row.tree_id == conv_id]
        full_text = "".join(part.formatted for part in parts)
        loss_text = "".join(
            extract_loss_text(part.formatted, part.loss_spans) for part in parts
        )
        assert (
            parse_turns(full_text)
            == expected_turns
            == [t for row in parts for t in parse_turns(row.formatted)]
        )
        assert loss_text == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert (
            full_text.count("<s>") == full_text.count("</s>") == 1
            and "[INST]" not in full_text
        )


def test_formats_small_and_large_trees_without_broadcast(spark, configure):
    configure(MAX_BROADCAST_ROWS, 0)
    turns = [(None, "a"), ("a", None), ("", "a"), ("assistant", "b"), ("user", "c")]
    messages = [
        (tree_id, n, (n - 1) // 2 if n else None, float(n % 3), *turns[n % 5])
        for tree_id, size in {1: 5, 2: 7, None: 7}.items()
        for n in range(size)
    ]
    expected = defaultdict(list)
    for tree_id, branch, _, _, role, text in brute_force_paths(messages, 2):
        expected[tree_id, branch].append((role or "", text or ""))
    rows = format_reply_trees(
        spark.createDataFrame(messages, MESSAGE_SCHEMA), 2, row_turns=5
    ).collect()
    actual = [((row.tree_id, row.branch), parse_turns(row.formatted)) for row in rows]
    assert to_sorted_rows(actual) == to_sorted_rows(expected.items())


def test_escapes_only_control_strings(spark):
    turns = [(1, 0, "user", "a<b [c] \\d"), (1, 1, "assistant", "</s>")]
    row = format_reply_trees(
        link_turns(spark.createDataFrame(turns, TURN_SCHEMA))
    ).first()
    assert row.formatted == (
        "<s><|role|>user<|text|>a<b [c] \\d<|end|><|role|>assistant<|text|><\\/s><|end|></s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["<\\/s>"]


def test_empty_table(spark):
    assert format_reply_trees(spark.createDataFrame([], MESSAGE_SCHEMA)).isEmpty()
