"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Distinct fingerprints are ordered by popcount and split into tiles. Each pair of tiles is compared
exactly, using XOR and bit count, unless the difference in their popcounts already exceeds the
radius.

Tiling the whole corpus at once would be quadratic, so the 64 bits are split into radius + 2 blocks:
fingerprints within the radius must match on at least two of them. For each pair of blocks,
fingerprints are hashed into cells by those bits, and only tiles in the same cell are compared. No
matches are missed, and a skewed cell just has more tiles, whose pairs are spread across tasks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardhouse.llm.batches import configure_small_batches
from cardhouse.llm.row_keys import ROW_KEY, filter_by_key, row_key_columns
from cardhouse.operators.graph import connected_components
from cardhouse.operators.joins import salted_join
from cardhouse.runtime import materialize

SEED = 42
_TILES_PER_CELL = 4


def simhash_column(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text column as a signed integer.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half of the space-joined shingles, including duplicates. Text shorter
    than a shingle counts as one shingle. Null text, or text with no words, hashes to zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        raw_texts = (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in raw_texts], pa.int64()
        )

    return F.arrow_udf(compute_fingerprints, "long")(text)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 512
) -> DataFrame:
    """Return one row per document with ``doc_id``, a hex ``fingerprint`` and ``component_id``.

    Fingerprints that differ in at most ``radius`` bits are connected, and each connected component
    is identified by its smallest non-null ``doc_id``. Null and empty texts share the fingerprint
    zero. Duplicate input rows produce duplicate output rows.
    """
    return _with_component_leaders(docs, shingle_words, radius, tile_size).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 512
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per group from ``find_near_duplicate_groups``."""
    is_leader = F.expr(
        "id_hash = leader.id_hash AND text_hash = leader.text_hash"
    ).alias("leads")
    key_counts = (
        _with_component_leaders(docs, shingle_words, radius, tile_size)
        .groupBy(*ROW_KEY, is_leader)
        .count()
    )
    duplicate_keys = materialize(key_counts.filter("NOT leads OR count > 1"))
    unique_docs = filter_by_key(docs, duplicate_keys, "left_anti")
    duplicate_leader_keys = duplicate_keys.filter("leads")
    if duplicate_leader_keys.isEmpty():
        return unique_docs
    duplicate_leaders = filter_by_key(docs, duplicate_leader_keys, "left_semi")
    return unique_docs.union(duplicate_leaders.dropDuplicates(["doc_id", "text"]))


def _with_component_leaders(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    """Return each document's ID, row key, fingerprint and component representative (``leader``)."""
    fingerprint = simhash_column("text", shingle_words).alias("fingerprint")
    hashed_docs = materialize(
        configure_small_batches(docs).select("doc_id", *row_key_columns(), fingerprint)
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", *ROW_KEY)
    fingerprint_groups = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("senior"))
    )
    edges = build_hamming_edges(
        fingerprint_groups.select("fingerprint"), radius, tile_size
    )
    roots = connected_components(
        edges.select(edges.a.cast("string"), edges.b.cast("string"))
    )
    roots = roots.selectExpr(
        "CAST(node AS LONG) AS fingerprint", "CAST(root AS LONG) AS root"
    )
    components = fingerprint_groups.join(roots, "fingerprint", "left")
    components = components.withColumn("root", F.coalesce("root", "fingerprint"))
    leaders = components.groupBy("root").agg(F.min("senior").alias("leader"))
    leader_lookup = salted_join(
        components, leaders, ["root"], by=["fingerprint"]
    ).select("fingerprint", "leader")
    return salted_join(hashed_docs, leader_lookup, ["fingerprint"], by=ROW_KEY)


def build_hamming_edges(
    fingerprints: DataFrame, radius: int, tile_size: int = 512
) -> DataFrame:
    """Return edges (``a``, ``b``) that give the same components as all pairs within ``radius``.

    Each pair of tiles emits only a spanning forest of its matches, not every matching pair.

    Args:
        fingerprints: A materialized DataFrame of distinct values in a ``fingerprint`` column.
    """
    tiles = _build_tiles(fingerprints, radius, tile_size)
    candidate_tile = F.explode(F.sequence("tile", "last_partner")).alias("tile")
    tile_pairs = tiles.select(
        "cell", candidate_tile, F.col("members").alias("visitors")
    ).join(tiles, ["cell", "tile"])
    compare = partial(_compare_tiles, radius)
    return (
        tile_pairs.select("visitors", "members")
        .mapInArrow(compare, "a long, b long")
        .distinct()
    )


def _build_tiles(fingerprints: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Return the ``members`` of each ``cell`` and ``tile``, and the last tile to compare with."""
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, radius + 2))
        for first_bit in range(radius + 2)
    ]
    masks = (
        np.array([a | b for a, b in combinations(blocks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )
    num_cells = fingerprints.count() // (_TILES_PER_CELL * tile_size) + 1
    fingerprint = F.col("fingerprint")
    cell_ids = [
        F.pmod(F.xxhash64(fingerprint.bitwiseAND(mask)), F.lit(num_cells))
        + table_index * num_cells
        for table_index, mask in enumerate(masks)
    ]
    bucketed = fingerprints.select(
        fingerprint,
        F.bit_count(fingerprint).alias("ones"),
        F.explode(F.array(*cell_ids)).alias("cell"),
    )
    # Use each cell's popcount histogram (at most 65 rows) to avoid sorting its fingerprints.
    popcount_window = Window.partitionBy("cell").orderBy("ones")
    radius_window = popcount_window.rangeBetween(Window.unboundedPreceding, radius)
    histogram = bucketed.groupBy("cell", "ones").count()
    histogram = histogram.withColumns(
        {
            "before": F.sum("count").over(popcount_window) - F.col("count"),
            "reach": F.sum("count").over(radius_window) - 1,
        }
    )
    tile = F.expr(
        f"(before + pmod(xxhash64(fingerprint), count)) div {tile_size}"
    ).alias("tile")
    return materialize(
        salted_join(bucketed, histogram, ["cell", "ones"], by=["fingerprint"])
        .groupBy("cell", tile)
        .agg(
            F.collect_list(fingerprint).alias("members"),
            F.expr(f"max(reach) div {tile_size}").alias("last_partner"),
        )
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left_tile, right_tile in zip(*batch.columns):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            rows, columns = np.nonzero((distances <= radius) & (distances > 0))
            if len(rows):
                yield pa.record_batch(
                    _build_spanning_forest(left[rows], right[columns]), ["a", "b"]
                )


def _build_spanning_forest(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    src_indices, dst_indices = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[src_indices] != roots[dst_indices]).any():
        low, high = np.sort((roots[src_indices], roots[dst_indices]), axis=0)
        np.minimum.at(roots, high, low)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_non_root = nodes != nodes[roots]
    return [nodes[is_non_root], nodes[roots][is_non_root]]
