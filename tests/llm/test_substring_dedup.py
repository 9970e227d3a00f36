import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardhouse.llm import queries
from cardhouse.llm.batches import lengths_to_offsets
from cardhouse.llm.fm_index import FMIndex
from cardhouse.llm.passages import find_candidate_passages
from cardhouse.llm.row_keys import row_key_columns
from cardhouse.llm.substring_dedup import deduplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_sorted_rows,
    create_documents_df,
    generate_text,
    split_words,
)


def sequences(max_value):
    return st.lists(
        st.lists(st.integers(1, max_value), max_size=40), min_size=1, max_size=6
    )


def flatten_with_offsets(lists):
    return np.array(sum(lists, []), np.int32), lengths_to_offsets(
        [len(part) for part in lists]
    )


@settings(max_examples=300, deadline=None)
@given(sequences(3), sequences(5), st.integers(1, 3))
def test_matching_statistics_match_brute_force(
    indexed_seqs, query_seqs, min_occurrences
):
    substring_counts = Counter(
        tuple(s[a:b]) for s in indexed_seqs for b in range(len(s) + 1) for a in range(b)
    )
    query_seqs = query_seqs + indexed_seqs
    expected = [
        max(
            b - a
            for b in range(a, len(s) + 1)
            if a == b or substring_counts[tuple(s[a:b])] >= min_occurrences
        )
        for s in query_seqs
        for a in range(len(s))
    ]
    thresholds = np.full(len(query_seqs), min_occurrences)
    assert (
        FMIndex(*flatten_with_offsets(indexed_seqs))
        .matching_statistics(*flatten_with_offsets(query_seqs), thresholds)
        .tolist()
        == expected
    )


def find_duplicates_brute_force(rows, window):
    """Yield each row's document ID, words and the indices of the words to remove."""
    word_lists = [split_words(text) for _, text in rows]
    doc_ngrams = [
        [tuple(tokens[n : n + window]) for n in range(len(tokens) - window + 1)]
        for tokens in word_lists
    ]
    ngram_counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, word_lists, doc_ngrams):
        starts = (n for n, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1)
        yield doc_id, words, {n + offset for n in starts for offset in range(window)}


def remove_words_at(words, indices):
    return [word for n, word in enumerate(words) if n not in indices]


def make_edge_case_corpus(window):
    rng = random.Random(window)
    boilerplate = generate_text(1000, 3 * window).split()
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 120_000),
        "a " * window,
        "b " * (window + 1),
        "c d e " * 90,
    ]
    for n in range(60):
        start = rng.randrange(window)
        shared_words = boilerplate[
            start : start + window + rng.choice([-1, 0, 1, window])
        ]
        separator = rng.choice([" ", "\n", " \t "])
        texts.append(
            separator.join(
                [generate_text(n + 2, n), *shared_words, generate_text(-n, 60 - n)]
            )
        )
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[30],
        (30, generate_text(500, 80)),
        (None, generate_text(501, 80)),
        (None, generate_text(502, 80)),
    ]


@pytest.mark.parametrize("window, shard_words", [(35, 400_000), (35, 140), (4, 50_000)])
def test_deduplication_matches_brute_force(spark, window, shard_words):
    rows = [
        row
        for row in make_edge_case_corpus(window)
        if len(row[1] or "") < 100 * shard_words
    ]
    actual = []
    for row in deduplicate_substrings(
        create_documents_df(spark, rows), window, shard_words
    ).collect():
        removed_indices = [n for start, end in row.removed for n in range(start, end)]
        actual.append(
            (
                row.doc_id,
                row.n_words,
                row.n_removed,
                removed_indices,
                split_words(row.text),
            )
        )
    assert to_sorted_rows(actual) == to_sorted_rows(
        (
            doc_id,
            len(words),
            len(removed_indices),
            sorted(removed_indices),
            remove_words_at(words, removed_indices),
        )
        for doc_id, words, removed_indices in find_duplicates_brute_force(rows, window)
    )


def test_boilerplate_does_not_cause_anchor_skew(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {generate_text(-1000, 30)} {generate_text(n + 500, 30)}",
        )
        for n in range(300)
    ]
    passages_df = find_candidate_passages(
        create_documents_df(spark, rows).select("text", *row_key_columns()), 35, 10
    )
    digest_counts_df = (
        passages_df.select("anchor", "digest").distinct().groupBy("anchor").count()
    )
    assert digest_counts_df.filter("count > 10").isEmpty()


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " a\n\nx y z\tb \n"), (2, "c  x y\nz")]
    deduplicated_df = deduplicate_substrings(
        create_documents_df(spark, rows), window=3
    ).select("text")
    assert to_sorted_rows(deduplicated_df) == [(" a\n\nb \n",), ("c  ",)]


def test_empty_table(spark):
    assert deduplicate_substrings(create_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, medium_dir):
    rows = (
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = []
    for doc_id, words, removed_indices in find_duplicates_brute_force(rows, 35):
        remaining_text = " ".join(remove_words_at(words, removed_indices))
        expected.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                hashlib.sha256(remaining_text.encode()).hexdigest(),
            )
        )
    assert to_sorted_rows(
        queries.repeated_passages(spark, medium_dir)
    ) == to_sorted_rows(expected)
