"""Pack document pieces into few fixed-length sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with room for exactly g more tokens. Each piece is placed
to minimize the sum of all N(g) squared (Csirik et al., "On the Sum-of-Squares Algorithm for Bin
Packing", 2006). This keeps gaps of every size available, so later pieces fit exactly.

Pieces are hash-partitioned into shards, and each shard streams through one packer, longest first.
In that order there is no benefit to reserving a gap, so a new sequence is opened only when a piece
fits no open one.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardhouse.llm.batches import configure_small_batches

_SHARD_SHIFT = 32
_NO_SEQUENCE = np.iinfo(np.int64).max


def compute_shard_count(docs: DataFrame, docs_per_shard: int = 20_000) -> int:
    """Return the shard count for about ``docs_per_shard`` documents (and short pieces) each."""
    return docs.count() // docs_per_shard + 1


def pack_pieces(pieces: DataFrame, capacity: int, shards: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from 0.

    Every row is placed, including duplicates and null ids. Existing columns with those two names
    are replaced, and the rest are preserved. Ties go to the tightest fit. The layout does not
    depend on the input partitioning, so task retries are deterministic.

    Args:
        pieces: Rows with ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    sharded = configure_small_batches(pieces).select(
        F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(shards))
        .cast("int")
        .alias("shard"),
        F.struct("*").alias("row"),
    )
    schema = (
        StructType([sharded.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        sharded.repartitionById(shards, "shard")
        .sortWithinPartitions(F.desc("row.length"), "row.doc_id", "row.piece")
        .mapInArrow(partial(_pack_shard, capacity), schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``length``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            "length",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


class SumOfSquaresPacker:
    """An online bin packer that tracks only open sequences, indexed by remaining capacity."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity, np.int64)
        self._open: list[list[int]] = [[] for _ in range(capacity)]
        self.sequences = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence index and its offset in that sequence."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens fits no sequence of {self._capacity}."
            )
        gap = self._best_gap(length)
        if gap == self._capacity:
            sequence, self.sequences = self.sequences, self.sequences + 1
        else:
            sequence = self._open[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._open[gap - length].append(sequence)
            self._counts[gap - length] += 1
        return sequence, self._capacity - gap

    def _best_gap(self, length: int) -> int:
        """Return the gap whose use minimizes the sum of squares, or the capacity if none fits."""
        if length == self._capacity:
            return length
        source_counts = self._counts[length:]
        target_counts = self._counts[:-length]
        deltas = np.where(
            source_counts > 0, 2 * (target_counts - source_counts) + 2, _NO_SEQUENCE
        )
        deltas[0] -= 1  # A full sequence is no longer counted.
        best_idx = int(deltas.argmin())
        return length + best_idx if source_counts[best_idx] else self._capacity


def _pack_shard(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    packer = SumOfSquaresPacker(capacity)
    for batch in batches:
        lengths = batch["row"].field("length").to_pylist()
        sequences, offsets = np.array([packer.place(length) for length in lengths]).T
        base_id = batch["shard"].to_numpy().astype(np.int64) << _SHARD_SHIFT
        yield pa.record_batch(
            {"row": batch["row"], "sequence_id": base_id + sequences, "offset": offsets}
        )
