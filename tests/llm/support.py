"""Test corpora and helpers. All text here is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "salt count score fingerprint id_hash text_hash words place spans strength quality hash "
    "shingle first length anchor parts row shard token host node up tree content content_id"
).split()

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "two words", "\x00"]
EDGE_CASE_TEXTS += ["ÉÀ ß İ 😀 日本語\u00a0x\u2003y", "a\x0bb\x0cc\rd"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, alphabet: str = "etaoinshrdlu") -> str:
    """Generate sentences of synthetic words with Zipf-like frequencies."""
    vocab_rng = random.Random(alphabet)
    vocabulary = [
        "".join(vocab_rng.choices(alphabet, k=vocab_rng.randint(2, 8)))
        for _ in range(2_000)
    ]
    weights = [1 / rank for rank in range(3, len(vocabulary) + 3)]
    words = random.Random(seed).choices(vocabulary, weights, k=n_words)
    return " ".join(word + "." * (index % 12 == 11) for index, word in enumerate(words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_exprs = (
        f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS if name not in df.columns
    )
    return df.selectExpr("*", *extra_exprs)


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of (id, text) rows plus ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)
    )


def to_sorted_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, preserving nulls and duplicates."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Arrow|Pandas", df._jdf.queryExecution().toString()))
