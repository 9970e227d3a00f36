"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder with
the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its
input columns. Null and empty texts, null and duplicate ids, and empty tables are handled as
documented by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse.llm.decontamination import drop_contaminated
from cardhouse.llm.packing import pack_pieces, compute_shard_count
from cardhouse.llm.pii import redact_personal_data
from cardhouse.llm.quality_ranker import drop_low_quality
from cardhouse.llm.queries import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    TOKENIZER_FILE,
    read_table,
)
from cardhouse.llm.simhash import drop_near_duplicates
from cardhouse.llm.tokenization import tokenize_into_pieces, resolve_tokenizer_path
from cardhouse.runtime import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a ranker trained on the corpus labels."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by SimHash Hamming distance <= 2."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column is present."""
    redacted_df = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    chunks_df = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
    )
    return pack_pieces(chunks_df, SEQUENCE_TOKENS, compute_shard_count(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
