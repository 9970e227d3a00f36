import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardhouse.llm import queries
from cardhouse.llm.language_id import (
    NgramHashing,
    identify_languages,
    train_language_model,
)
from tests.llm.support import (
    to_sorted_rows,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

EXAMPLE_SCHEMA = "text string, lang string"
ALPHABETS = {"aa": "etaoinshrdlu", "bb": "etaoinéèçpqu", "cc": "абвгдежзикло"}


def ngrams(text):
    padded = f" {text.lower()} "
    return Counter(
        padded[n : n + size] for size in (1, 2) for n in range(len(padded) - size + 1)
    )


def test_posteriors_match_reference_naive_bayes(spark):
    examples = [("abc ab", "x"), ("AB😀", "x"), ("bcd", "y"), ("bcd", "y"), ("", "y")]
    hashing = NgramHashing(longest=2, bits=18)
    train_df = spark.createDataFrame(
        [*examples, (None, "z"), ("abc", None)], EXAMPLE_SCHEMA
    )
    model = train_language_model(train_df, hashing, smoothing=0.001)
    texts = ["b", "", "c😀", "Bc"]
    for text, prediction in zip(texts, model.predict(pa.array(texts)).to_pylist()):
        joint = {}
        for language in "xy":
            language_ngrams = [
                ngrams(example) for example, lang in examples if lang == language
            ]
            counts = sum(language_ngrams, Counter())
            total = counts.total() + 0.001 * hashing.buckets
            likelihoods = (
                (counts[ngram] + 0.001) / total for ngram in ngrams(text).elements()
            )
            joint[language] = len(language_ngrams) * math.prod(likelihoods)
        best = max(joint, key=joint.get)
        expected = (best, pytest.approx(joint[best] / sum(joint.values()), rel=1e-4))
        assert tuple(prediction.values()) == (expected if text else ("und", 0))


def test_handles_edge_case_rows(spark):
    examples = [
        (generate_text(n, 80, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(5)
    ]
    model = train_language_model(
        with_conflicting_columns(spark.createDataFrame(examples, EXAMPLE_SCHEMA))
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (4, generate_text(9, 150_000, ALPHABETS["bb"])),
    ]
    rows += [(None, "где"), (5, generate_text(9, 20)), (5, generate_text(9, 20))]
    predictions_df = identify_languages(create_documents_df(spark, rows), model)
    expected = zip(
        (1, 2, 3, 4, None, 5, 5), ("und", "und", "und", "bb", "cc", "aa", "aa")
    )
    assert to_sorted_rows(
        predictions_df.filter("score BETWEEN 0 AND 1").select("doc_id", "language")
    ) == to_sorted_rows(expected)


def test_breaks_ties_by_language_code(spark):
    train_df = spark.createDataFrame(
        [("same", f"l{n % 40:02}") for n in range(80)], EXAMPLE_SCHEMA
    )
    model = train_language_model(train_df.coalesce(1), NgramHashing(bits=8))
    assert model.predict(pa.array(["same"])).to_pylist() == [
        {"language": "l00", "score": 1 / 40}
    ]


def test_empty_tables(spark):
    model = train_language_model(spark.createDataFrame([], EXAMPLE_SCHEMA))
    assert to_sorted_rows(
        identify_languages(create_documents_df(spark, [(1, "text")]), model)
    ) == [(1, "und", 0.0)]
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, medium_dir):
    labels = queries.read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    rows = (
        queries.languages(spark, medium_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.97
