"""All names, addresses, numbers and keys in this module are synthetic test data."""

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardhouse.llm import queries
from cardhouse.llm.batches import map_chunks
from cardhouse.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    redact_personal_data,
)
from cardhouse.llm.pii_labelers import find_candidates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_sorted_rows,
    create_documents_df,
    generate_text,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+- ()aé01\n",
    "x.y",
    "a@b.c",
    "1.2.",
    "256",
    "0255",
    "4111",
    "000000",
    "+1 (555) ",
]

REDACTIONS = {
    "write to jo.b@mail.example.org, not to 10.0.0.300": "write to [EMAIL], not to 10.0.0.300",
    "😀 from 10.1.2.3 pay 4111 1111 1111 1111": "😀 from [IP] pay [CARD]",
    "version 10.1.2.3": "version [IP]",
    "ring +1 (212) 555-0187 or call 212-555-0187": "ring [PHONE] or call [PHONE]",
    "+378282246310005 is both": "[PHONE] is both",
    'token = "0b96a8c8d79c4a5085c919698889f59b72ab7bb6"': 'token = "[SECRET]"',
    "my name is Maria Lopez": "my name is [NAME]",
    "ssn 219-09-9999, lives at 12 Elm Street": "ssn [NATIONAL_ID], lives at [ADDRESS]",
}
NON_PII_TEXTS = [
    "Licensed under the General Public License, Version 2.0.",
    "order 1234567890123 of 2024-03-02, in the Blue Room",
    "see how-to-bake-bread-in-30-minutes",
    generate_text(0, 100_000),
    *EDGE_CASE_TEXTS,
]


def find_reference_spans(text):
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match[0] if c.isdigit()][::-1]
            luhn_sum = sum(
                sum(map(int, str(d * (1 + n % 2)))) for n, d in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=2_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in find_candidates(text) if span.base
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "+1", "@a", " @a.b", "a-1", "Aa ", "1 ", "("]
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    find_candidates(unit * 100_000)
    assert time.process_time() - start_time < 5


def test_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    true_labels = np.where(rng.random(20_000) < 0.4, 1, -1)[:, None]
    votes = np.where(
        rng.random((20_000, 5)) < true_reliabilities, true_labels, -true_labels
    )
    votes, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.8), axis=0, return_counts=True
    )
    reliabilities, _ = estimate_reliabilities(votes, np.zeros(len(votes), int), counts)
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.02)


def test_redacts_only_pii(spark):
    rows = list(enumerate([*REDACTIONS, *NON_PII_TEXTS]))
    rows += [rows[0], (None, rows[1][1])]
    docs = create_documents_df(spark, rows)
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert to_sorted_rows(redacted_df.select("doc_id", "text")) == to_sorted_rows(
        (n, REDACTIONS.get(t, t)) for n, t in rows
    )
    flagged_df = find_personal_data(docs).selectExpr("doc_id", "size(spans) > 0")
    assert to_sorted_rows(flagged_df) == to_sorted_rows(
        (doc_id, text in REDACTIONS) for doc_id, text in rows
    )


def test_tables_without_candidates(spark):
    assert find_personal_data(create_documents_df(spark, [])).isEmpty()
    assert to_sorted_rows(
        find_personal_data(create_documents_df(spark, [(1, None)]))
    ) == [(1, [])]


def test_query_digests_match_reference_spans(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    for row in queries.personal_data(spark, medium_dir).join(docs, "doc_id").collect():
        spans = find_reference_spans(row.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in spans)
            for kind in REFERENCE_PATTERNS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_training_scans_each_text_once(spark, monkeypatch):
    scan_count = spark.sparkContext.accumulator(0)

    def find_candidates_spy(text):
        scan_count.add(1)
        return find_candidates(text)

    monkeypatch.setattr("cardhouse.llm.pii.find_candidates", find_candidates_spy)
    # The email addresses are synthetic.
    redact_personal_data(
        create_documents_df(
            spark, [(n, f"write to jo{n}@example.org") for n in range(6)]
        )
    )
    assert scan_count.value == 6


def test_udf_returns_only_modified_texts(spark, monkeypatch):
    non_null_count = spark.sparkContext.accumulator(0)

    def map_chunks_spy(func, texts):
        results = map_chunks(func, texts)
        non_null_count.add(len(results) - results.null_count)
        return results

    monkeypatch.setattr("cardhouse.llm.pii.map_chunks", map_chunks_spy)
    rows = list(enumerate([*REDACTIONS, *NON_PII_TEXTS]))
    redacted_df = redact_personal_data(create_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert to_sorted_rows(redacted_df) == to_sorted_rows(
        (n, REDACTIONS.get(text, text)) for n, text in rows
    )
    assert non_null_count.value == len(REDACTIONS)
