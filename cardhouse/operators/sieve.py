"""Bloom filtering and hashed label lookups that reduce the number of rows to shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse.runtime import materialize

BLOOM_FILTER_WORDS = "spark.cardhouse.sieveWords"
DEFAULT_BLOOM_FILTER_WORDS = 524_288

_MAX_LABEL = 255


class BloomFilter:
    """A broadcast Bloom filter over a set of keys, with null-safe matching.

    The filter uses at most ``BLOOM_FILTER_WORDS`` 64-bit words. There are no false negatives, but
    false positives increase with the number of keys, so an exact check must follow. Rows with the
    same key values always get the same result.
    """

    def __init__(self, keys: DataFrame):
        key_hash = F.col("_code")
        word_index = hash_to_word_index(key_hash, keys.sparkSession)
        mask1, mask2, mask3 = (
            bit_mask(F.shiftright(key_hash, shift)) for shift in (46, 52, 58)
        )
        mask = mask1.bitwiseOR(mask2).bitwiseOR(mask3)
        hashes = keys.select(F.xxhash64(*keys.columns).alias("_code"))
        words = hashes.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        self._words = F.broadcast(materialize(words))
        self._is_set = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )

    def passed(self, df: DataFrame, on: Sequence[str | Column]) -> DataFrame:
        """Return rows that may match a key. ``on`` must match the key columns in order and type."""
        return self._join(df, on, "inner")

    def failed(self, df: DataFrame, on: Sequence[str | Column]) -> DataFrame:
        """Return rows that definitely do not match any key."""
        return self._join(df, on, "left_anti")

    def _join(self, df: DataFrame, on: Sequence[str | Column], how: str) -> DataFrame:
        hashed = df.withColumn("_code", F.xxhash64(*on))
        return hashed.join(self._words, self._is_set, how).select(df.columns)


def apply_bloom_filter(
    df: DataFrame, on: Sequence[str | Column], keys: DataFrame
) -> DataFrame:
    """Return the rows that pass a ``BloomFilter`` built from ``keys``."""
    return BloomFilter(keys).passed(df, on)


def with_unambiguous_label(df: DataFrame, on: str, labels: DataFrame) -> DataFrame:
    """Add each key's label, if unambiguous, from a hash table of ``BLOOM_FILTER_WORDS`` words.

    Each key hashes to one byte of a word, which stores a label only if all its keys share that
    single label. Other rows get null and need a join. A key in ``labels`` gets either its unique
    label or null; a key missing from ``labels`` may get any label.

    Args:
        labels: Two columns: a key and a non-negative integer label. Only labels from 1 to 255 are
            ever returned.
    """

    def locate_slot(key_col: str) -> tuple[Column, Column]:
        key_hash = F.xxhash64(key_col)
        return hash_to_word_index(key_hash, df.sparkSession), (
            F.shiftrightunsigned(key_hash, 61) * 8
        ).cast("int")

    key_col, label_col = labels.columns
    word_index, shift = locate_slot(key_col)
    words = materialize(
        labels.groupBy(word_index.alias("_word"), shift.alias("shift"))
        .agg(F.min(label_col).alias("low"), F.max(label_col).alias("high"))
        .filter(f"low = high AND high <= {_MAX_LABEL}")
        .groupBy("_word")
        .agg(F.expr("bit_or(shiftleft(BIGINT(low), shift)) AS _labels"))
    )
    word_index, shift = locate_slot(on)
    label = F.call_function("shiftright", F.col("_labels"), shift).bitwiseAND(
        _MAX_LABEL
    )
    joined = df.join(F.broadcast(words), word_index == F.col("_word"), "left")
    return joined.select(*df.columns, F.nullif(label, F.lit(0)).alias(label_col))


def hash_to_word_index(key_hash: Column, spark: SparkSession) -> Column:
    """Map a hash to a word index, modulo the configured ``BLOOM_FILTER_WORDS``."""
    return F.pmod(
        key_hash,
        F.lit(int(spark.conf.get(BLOOM_FILTER_WORDS, str(DEFAULT_BLOOM_FILTER_WORDS)))),
    )


def bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``bit_index`` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.expr("1L"), bit_index.bitwiseAND(63).cast("int")
    )
