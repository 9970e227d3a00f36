import re

import pytest

from cardhouse.llm import queries
from cardhouse.llm.decontamination import drop_contaminated, find_contamination
from cardhouse.llm.queries_sql import BENCHMARK_LEAKS
from cardhouse.operators.joins import MAX_BROADCAST_ROWS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_sorted_rows,
    create_documents_df,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql

ITEM_SCHEMA = "item_id long, text string"


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[n : n + 5]) for n in range(len(words) - 4)}


def brute_force_overlaps(rows, items):
    for doc_id, text in set(rows):
        doc_shingles = shingles(text)
        for item_id, item in set(items):
            item_shingles = shingles(item)
            if item_shingles and 5 * (
                overlap := len(item_shingles & doc_shingles)
            ) >= 4 * len(item_shingles):
                yield doc_id, item_id, overlap, overlap / len(item_shingles)


@pytest.fixture(scope="module")
def corpus():
    """Embed benchmark items of varying length, in full and truncated near the overlap threshold."""
    items = [
        (n, generate_text(100 + n, size))
        for n, size in enumerate([5, 9, 14, 20, 21, 44, 304])
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 60_000)} {items[2][1].upper().replace(' ', ',\n')}",
    ]
    for n, item in items:
        words = item.split()
        threshold = (4 * (len(item.split()) - 4)) // 5 + 4
        for num_words in (threshold - 1, threshold, threshold + 1, len(words)):
            texts.append(
                " ".join(
                    [
                        generate_text(n, 300),
                        *words[:num_words],
                        generate_text(num_words, 30),
                    ]
                )
            )
            texts.append(" ".join(words[-num_words:] * 2))
    rows = list(enumerate(texts))
    rows += [
        rows[-1],
        (rows[-1][0], "a clean text under a leaked id"),
        (None, items[0][1]),
    ]
    return rows, [
        *items,
        items[1],
        (None, items[3][1]),
        (7, None),
        (8, ""),
        (9, "two words"),
    ]


@pytest.mark.parametrize("broadcast_rows", [10_000, 0])
def test_find_contamination_matches_brute_force(
    spark, configure, corpus, broadcast_rows
):
    configure(MAX_BROADCAST_ROWS, broadcast_rows)
    rows, items = corpus
    expected = to_sorted_rows(brute_force_overlaps(rows, items))
    assert {0.8, 1.0} < {pair[3] for pair in expected}
    benchmark_df = with_conflicting_columns(spark.createDataFrame(items, ITEM_SCHEMA))
    assert (
        to_sorted_rows(
            find_contamination(create_documents_df(spark, rows), benchmark_df)
        )
        == expected
    )


def test_drops_only_contaminated_rows(spark, corpus):
    rows, items = corpus
    docs = create_documents_df(spark, rows)
    filtered_df = drop_contaminated(docs, spark.createDataFrame(items, ITEM_SCHEMA))
    assert filtered_df.columns == docs.columns
    expected = (row for row in rows if not any(brute_force_overlaps([row], items)))
    assert to_sorted_rows(filtered_df.select("doc_id", "text")) == to_sorted_rows(
        expected
    )


def test_empty_benchmark(spark, corpus):
    docs = create_documents_df(spark, corpus[0])
    assert find_contamination(docs, spark.createDataFrame([], ITEM_SCHEMA)).isEmpty()


def test_query_matches_sql_without_python_udfs(spark, medium_dir):
    leaks_df = queries.benchmark_leaks(spark, medium_dir)
    assert assert_matches_sql(leaks_df, BENCHMARK_LEAKS, medium_dir) > 0
    assert not uses_python_udf(leaks_df)
