import random

import pytest
import xxhash

from cardhouse.llm import simhash
from cardhouse.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    find_near_duplicate_groups,
)
from cardhouse.operators.joins import MAX_BROADCAST_ROWS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_sorted_rows,
    create_documents_df,
    generate_text,
    split_words,
)

BIT_MASKS = [1 << bit for bit in range(64)]


def reference_simhash(text):
    words = split_words((text or "").encode().lower().decode())
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.fixture(scope="module")
def corpus():
    texts = [*EDGE_CASE_TEXTS, "ONE", generate_text(0, 30_000)]
    for seed in range(1, 9):
        text = generate_text(seed, 900)
        texts += [
            text,
            text.upper(),
            f"{text} x",
            f"y {text} z",
            f"{text} {generate_text(99, 200)}",
        ]
    rows = list(enumerate(texts))
    rows += [rows[10], rows[11], (10, "same id, other text")]
    return [*rows, (None, texts[15]), (None, "alone")]


def expected_groups(corpus):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in corpus]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    groups = connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )
    assert any(len(group) > 1 for group in groups.values())
    for doc_id, fingerprint in doc_fingerprints:
        ids = [
            other_id
            for other_id, other_fp in doc_fingerprints
            if other_fp in groups[fingerprint] and other_id is not None
        ]
        yield doc_id, f"{fingerprint:016x}", min(ids, default=None), groups[fingerprint]


def test_groups_match_brute_force(spark, corpus):
    groups_df = find_near_duplicate_groups(create_documents_df(spark, corpus))
    assert to_sorted_rows(groups_df) == to_sorted_rows(
        row[:3] for row in expected_groups(corpus)
    )


def test_keeps_one_row_per_group(spark, configure, corpus):
    configure(MAX_BROADCAST_ROWS, 0)
    docs = create_documents_df(spark, corpus)
    deduplicated_df = drop_near_duplicates(docs)
    canonical_ids = {
        group: (canonical_id,) for _, _, canonical_id, group in expected_groups(corpus)
    }
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_rows(deduplicated_df.select("doc_id")) == to_sorted_rows(
        canonical_ids.values()
    )


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_small_tiles_preserve_connectivity_in_dense_clusters(spark, radius):
    rng = random.Random(radius)
    fingerprints = {0, -1, -(2**63)}
    for size in [400, *[4] * 40]:
        centre = rng.getrandbits(64)
        flip_masks = (sum(rng.sample(BIT_MASKS, rng.randrange(4))) for _ in range(size))
        fingerprints |= {(centre ^ mask) - 2**63 for mask in flip_masks}
    fingerprints_df = spark.createDataFrame(zip(fingerprints), "fingerprint long")
    edges = build_hamming_edges(fingerprints_df, radius, tile_size=8).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_prunes_tile_pairs_with_distant_popcounts(spark):
    fingerprints_df = spark.createDataFrame(
        [(mask - 1,) for mask in BIT_MASKS[:62:2]], "fingerprint long"
    )
    tiles = simhash._build_tiles(fingerprints_df, radius=2, tile_size=8).collect()
    assert max(tile.tile for tile in tiles) == 3
    assert all(
        tile.last_partner <= tile.tile + 1 and len(tile.members) <= 8 for tile in tiles
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
