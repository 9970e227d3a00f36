"""Find short benchmark items inside long documents, using only Spark SQL.

A document contains an item if it has at least a ``threshold`` fraction of the item's distinct word
shingles. Jaccard similarity is unsuitable here, as it decreases with the document's length.

Items are bucketed by size, in powers of two, and get bottom-k MinHash sketches: their k smallest
shingle hashes. The bucket's upper bound sets k, just above the number of missing shingles allowed
for an item of that size. A document's sketch is its hashes up to the largest in any item's sketch,
so it grows with the document. The fraction of an item's sketch found there estimates the
containment, and a pair is pruned only if it already misses more shingles than the whole item is
allowed to. This gives no false negatives. Candidates are then verified on the exact shingle text.

Words are lower-cased runs of letters and digits, so matching ignores case and punctuation.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.llm.row_keys import ROW_KEY, filter_by_key, row_key_columns
from cardhouse.operators.joins import broadcast_if_small, lookup_join, salted_join
from cardhouse.runtime import materialize

_ITEM_KEY = ["item_id_hash", "item_text_hash"]


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings that determine when a document contains a benchmark item.

    Attributes:
        shingle_words: The number of words per shingle. A shorter text has none and never matches.
        threshold: The minimum fraction of an item's distinct shingles to match. Must be above 0.
        spare_hashes: The number of sketch hashes beyond the allowed number of missing shingles.
            Higher values give fewer false-positive candidates.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    spare_hashes: int = 3

    def may_lack(self, size: Column) -> Column:
        """Return how many of an item's ``size`` shingles a matching document may be missing."""
        return size - F.ceil(size * F.lit(self.threshold).cast("decimal(10, 9)")).cast(
            "long"
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return matching ``doc_id``, ``item_id`` pairs with ``shared_shingles`` and ``containment``.

    Null and empty texts match nothing. Duplicate rows on either side are reported once, and a
    null id is reported as null.

    Args:
        benchmark: Benchmark items with ``item_id`` and ``text`` columns.
    """
    return _find_verified_pairs(docs, benchmark, config).drop(*ROW_KEY)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, without deduplicating the rest."""
    contaminated_keys = (
        _find_verified_pairs(docs, benchmark, config).select(*ROW_KEY).distinct()
    )
    return filter_by_key(docs, materialize(contaminated_keys), "left_anti")


def _find_verified_pairs(
    docs: DataFrame, benchmark: DataFrame, config: ContainmentConfig
) -> DataFrame:
    texts = docs.select("doc_id", "text", *row_key_columns())
    items = materialize(_sketch_benchmark_items(benchmark, config))
    candidates = materialize(_find_candidate_pairs(texts, items, config))
    # Shingle each candidate document once, regardless of how many items it may contain.
    candidate_docs = texts.join(
        broadcast_if_small(candidates.select(*ROW_KEY)), ROW_KEY, "left_semi"
    )
    doc_shingles = _explode_shingle_positions(candidate_docs, config).select(
        "doc_id", *ROW_KEY, _shingle_at(F.col("place"), config).alias("shingle")
    )
    item_shingles = salted_join(candidates, items, _ITEM_KEY, by=ROW_KEY).select(
        *ROW_KEY, *_ITEM_KEY, "item_id", "size", F.explode("shingles").alias("shingle")
    )
    benchmark_shingles = materialize(
        items.select(F.explode("shingles").alias("shingle")).distinct()
    )
    shared = F.col("shared_shingles")
    size = F.col("size")
    return (
        lookup_join(doc_shingles, benchmark_shingles, ["shingle"], by=ROW_KEY)
        .distinct()
        .join(item_shingles, [*ROW_KEY, "shingle"])
        .groupBy(*ROW_KEY, *_ITEM_KEY, "doc_id", "item_id", "size")
        .agg(F.count("*").alias("shared_shingles"))
        .filter(size - shared <= config.may_lack(size))
        .select(
            *ROW_KEY, "doc_id", "item_id", shared, (shared / size).alias("containment")
        )
    )


def _sketch_benchmark_items(
    benchmark: DataFrame, config: ContainmentConfig
) -> DataFrame:
    """Compute each item's distinct ``shingles``, their count ``size``, and a MinHash ``sketch``."""
    key_cols = (
        column.alias(name)
        for column, name in zip(row_key_columns("item_id"), _ITEM_KEY)
    )
    positions = _places(config)
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .select("item_id", *key_cols, _words())
        .withColumn(
            "shingles", F.transform(positions, lambda pos: _shingle_at(pos, config))
        )
        .withColumn("shingles", F.array_distinct("shingles"))
        .withColumn("size", F.size("shingles"))
        .filter("size > 0")
    )
    size_upper_bound = F.pow(2, F.ceil(F.log2("size"))).cast("long")
    sketch_length = config.may_lack(size_upper_bound) + config.spare_hashes
    hashes = F.sort_array(F.transform("shingles", lambda shingle: F.xxhash64(shingle)))
    return items.drop("words").withColumn(
        "sketch", F.slice(hashes, 1, sketch_length.cast("int"))
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, config: ContainmentConfig
) -> DataFrame:
    """Return the keys of document-item pairs whose sketches share enough hashes."""
    min_matches = F.size("sketch") - config.may_lack(F.col("size"))
    inverted_index = materialize(
        items.select(
            *_ITEM_KEY, min_matches.alias("needed"), F.explode("sketch").alias("hash")
        )
    )
    max_hash = inverted_index.agg(F.max("hash")).first()[0]
    doc_sketches = (
        _explode_shingle_positions(texts, config)
        .select(*ROW_KEY, F.xxhash64(_shingle_at(F.col("place"), config)).alias("hash"))
        .filter(F.col("hash") <= F.lit(max_hash).cast("long"))
    )
    return (
        lookup_join(doc_sketches, inverted_index, ["hash"], by=ROW_KEY)
        .groupBy(*ROW_KEY, *_ITEM_KEY, "needed")
        .agg(F.count_distinct("hash").alias("found"))
        .filter("found >= needed")
        .select(*ROW_KEY, *_ITEM_KEY)
    )


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias(
        "words"
    )


def _places(config: ContainmentConfig) -> Column:
    """Return the shingle start positions in ``words``, or null if there are none."""
    last_start = F.size("words") - config.shingle_words
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start))


def _explode_shingle_positions(
    texts: DataFrame, config: ContainmentConfig
) -> DataFrame:
    """Explode to one row per shingle. Unlike a higher-order function, this supports codegen."""
    tokenized = texts.select("doc_id", *ROW_KEY, _words())
    return tokenized.withColumn("place", F.explode(_places(config)))


def _shingle_at(position: Column, config: ContainmentConfig) -> Column:
    offsets = range(config.shingle_words)
    return F.concat_ws(" ", *(F.get("words", position + offset) for offset in offsets))
