import base64
import random
from collections import Counter

from cardhouse.llm.quality_rules import apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_sorted_rows,
    create_documents_df,
    generate_text,
    split_words,
)


def compute_expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)),
        num_repeated_words,
        len(words) < 50 or 100 * num_repeated_words > 50 * len(words),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [*"abé#\x00   \n\t\x1c\x85", "<>", "abcdefghi", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *texts,
                generate_text(0, 200_000),
                "x" * 10**6,
                "a a a a",
            ]
        )
    )
    rows += [rows[20], (None, texts[0])]
    result_df = apply_quality_rules(create_documents_df(spark, rows))
    metrics_df = result_df.select(*result_df.columns[:6], "base_failed")
    assert to_sorted_rows(metrics_df) == to_sorted_rows(
        compute_expected_metrics(*row) for row in rows
    )


def test_rejects_low_quality_text_with_expected_reason(spark):
    # Synthetic low-quality text: Base85-encoded random bytes, and one long word with a counter.
    rng = random.Random(1)
    noise = " ".join(base64.b85encode(rng.randbytes(24)).decode() for _ in range(150))
    boilerplate = " ".join(f"{'boilerplate' * 4}{n}" for n in range(100))
    cases = [
        *((generate_text(size, size), None) for size in (50, 200, 1_000, 30_000)),
        (generate_text(0, 49), "too_short"),
        (None, "too_short"),
        (generate_text(0, 30) * 4, "repeated_phrases"),
        (boilerplate, "repetitive"),
        (noise, "incompressible"),
        (f"{generate_text(0, 900)} {boilerplate} {noise}", "odd_chunks"),
    ]
    result_df = apply_quality_rules(
        create_documents_df(spark, [(n, case[0]) for n, case in enumerate(cases)])
    )
    expected = ((n, reason is None, reason) for n, (_, reason) in enumerate(cases))
    assert to_sorted_rows(
        result_df.select("doc_id", "kept", "reason")
    ) == to_sorted_rows(expected)


def test_empty_table(spark):
    assert apply_quality_rules(create_documents_df(spark, [])).collect() == []
