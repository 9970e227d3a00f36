"""Preconfigured corpus queries over a directory with one ``<table>.parquet`` per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse.llm.decontamination import find_contamination
from cardhouse.llm.language_id import identify_languages, train_language_model
from cardhouse.llm.packing import pack_pieces, compute_shard_count
from cardhouse.llm.pii import find_personal_data
from cardhouse.llm.pii_labelers import BASE_KINDS
from cardhouse.llm.quality_ranker import score_documents
from cardhouse.llm.quality_rules import apply_quality_rules
from cardhouse.llm.simhash import find_near_duplicate_groups
from cardhouse.llm.substring_dedup import deduplicate_substrings
from cardhouse.llm.tokenization import tokenize_into_pieces, resolve_tokenizer_path
from cardhouse.llm.url_filter import ALLOW, BLOCK, apply_url_rules

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 1024

# Rules matching a host (including subdomains) and path prefix. They take priority over spam words.
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
# Keywords for advertising, gambling, pharmacy and adult sites, matched as whole words.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_SITE_PRIORITY = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching site ``rule`` or spam ``pattern``."""
    rules = [
        *(
            (f"||{site}", verdict, _SITE_PRIORITY)
            for site, verdict in SITE_RULES.items()
        ),
        *((f"^{word}^", BLOCK, 0) for word in SPAM_WORDS),
    ]
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    rules_df = spark.tvf.inline(rules_array).toDF("pattern", "verdict", "priority")
    site = F.when(F.col("priority") == _SITE_PRIORITY, F.substr("pattern", F.lit(3)))
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules_df).select(
        "page_id", "host", "path", site.alias("rule"), "verdict", "pattern"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linked by Hamming distance <= 2."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. One fifth are ``held_out``, so their labels are not used."""
    held_out = _assign_fold(5) == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return score_documents(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.col("accepted").cast("int").alias("predicted"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark contamination, returning one row per matching document and benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the word-count and compression rules."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
        "ratio",
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(TOKENIZER_FILE),
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
    )
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(with_checksums, SEQUENCE_TOKENS, compute_shard_count(docs))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate passages and a hash of the kept text."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a hash of the base spans."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    base_spans = F.filter("spans", lambda span: span["base"])
    counts = (
        (F.size(base_spans) - F.size(F.array_remove(base_spans["kind"], kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in BASE_KINDS
    )
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *counts,
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
