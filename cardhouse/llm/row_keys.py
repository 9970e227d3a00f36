"""Hash-based join keys for rows whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.operators.joins import broadcast_if_small

ROW_KEY = ["id_hash", "text_hash"]


def row_key_columns(id_col: str = "doc_id", text_col: str = "text") -> list[Column]:
    """Return the ``ROW_KEY`` columns: non-null hashes identifying each distinct (id, text) pair."""
    return [
        F.xxhash64(column).alias(name)
        for column, name in zip((id_col, text_col), ROW_KEY)
    ]


def filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents against stored row keys, preserving the document schema."""
    conditions = [
        F.xxhash64(docs[name]) == keys[key]
        for name, key in zip(("doc_id", "text"), ROW_KEY)
    ]
    return docs.join(broadcast_if_small(keys), conditions, how)
