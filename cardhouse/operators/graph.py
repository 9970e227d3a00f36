"""Connected components and shortest paths on graphs represented as edge DataFrames.

Both algorithms avoid running one Spark job per hop: each task solves its subgraph locally, and
only connections that span tasks need further iterations.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush
from itertools import count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.operators.joins import lookup_join, salted_join
from cardhouse.operators.rows import union_all
from cardhouse.operators.skew import max_group_rows
from cardhouse.runtime import materialize, create_scratch_dir

# Pickle the task functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGES = pa.schema([("node", pa.string()), ("root", pa.string())])
_PATHS = pa.schema(
    [("node", pa.string()), ("hops", pa.int32()), ("source", pa.string())]
)
_BATCH_ROWS = 10_000
_CUT_GROWTH = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until the graph is a star forest. Each task contracts its local
    edges before every iteration, which eliminates most iterations. The edge count never grows.

    Args:
        edges: Undirected edges as two string columns.
    """
    src, dst = edges.columns
    contract = partial(_contract_to_stars, max_group_rows(edges.sparkSession))
    directed_edges = edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    while True:
        partitioned = directed_edges.hint("rebalance", "root").sortWithinPartitions(
            "root"
        )
        directed_edges = materialize(
            partitioned.mapInArrow(contract, "node string, root string")
        )
        if _is_star_forest(directed_edges):
            return directed_edges
        # Deduplicate globally: duplicate edges in different partitions would prevent convergence.
        directed_edges = _small_star(_large_star(directed_edges)).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with the smallest node that the root points to, if any."""
    return edges.join(
        _get_min_roots(edges), F.expr("root = member"), "left"
    ).selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest root, and connect its other roots to that root."""
    return edges.join(_get_min_roots(edges), F.expr("node = member")).selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("node").alias("member")).agg(
        F.min("root").alias("lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is a leaf with one root, or a root with only incoming edges."""
    endpoints = edges.selectExpr("posexplode(array(node, root)) AS (side, member)")
    nodes = endpoints.groupBy("member").agg(
        F.expr("min(side) = 0 AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def _contract_to_stars(
    chunk_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of edges to stars using union-find, preserving connectivity."""
    edges = _batches_to_tuples(batches)
    while chunk := list(islice(edges, chunk_size)):
        parents: dict[str, str] = {}
        for edge in chunk:
            min_root, max_root = sorted(_find_root(parents, node) for node in edge)
            if min_root != max_root:
                parents[max_root] = min_root
        yield from _tuples_to_batches(
            ((node, _find_root(parents, node)) for node in list(parents)), _EDGES
        )


def _find_root(parents: dict[str, str], node: str) -> str:
    while node in parents:
        parent = parents[node]
        parents[node] = parents.get(parent, parent)
        node = parents[node]
    return node


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the nearest ``source`` of each reachable ``node``, with its distance in ``hops``.

    Ties go to the smallest source. Edges are partitioned into connected blocks that each fit in a
    task. Each iteration computes all distances within the blocks that contain frontier nodes, and
    propagates only those of boundary nodes. A long chain therefore takes one iteration per block
    crossed rather than one per hop.

    Args:
        edges: Undirected edges as two string columns.
        sources: Source nodes as one string column. Isolated nodes are allowed.
    """
    blocks = materialize(_partition_edges(edges.toDF("a", "b").distinct()))
    block_nodes = blocks.selectExpr("block", "explode(array(a, b)) AS node").distinct()
    boundary = materialize(
        block_nodes.groupBy("node").count().filter("count > 1").select("node")
    )
    initial_paths = (
        sources.toDF("node")
        .distinct()
        .selectExpr("node", "0 AS hops", "node AS source")
    )
    known_paths = frontier = initial_paths = materialize(initial_paths)
    scratch_dir = create_scratch_dir(edges.sparkSession, "paths")
    read_paths = edges.sparkSession.read.schema(initial_paths.schema).parquet
    for iteration in count():
        _search(blocks, block_nodes.join(frontier, "node")).write.parquet(
            f"{scratch_dir}/{iteration}"
        )
        candidates = read_paths(f"{scratch_dir}/{iteration}").join(
            boundary, "node", "left_semi"
        )
        combined = known_paths.selectExpr("*", "false AS is_new").union(
            candidates.selectExpr("*", "true")
        )
        shortest = materialize(_keep_shortest_paths(combined))
        known_paths = shortest.drop("is_new")
        frontier = shortest.filter("is_new").drop("is_new")
        if frontier.isEmpty():
            return _keep_shortest_paths(
                initial_paths.union(read_paths(scratch_dir, recursiveFileLookup=True))
            )


def _partition_edges(edges: DataFrame) -> DataFrame:
    """Assign each edge a ``block``: its component, or a connected subgraph of an oversized one.

    Oversized components are split at a pseudorandom fraction of their nodes, which increases until
    the blocks fit. Chains split immediately into long segments; only dense cores are split finely.
    """
    max_rows, cut_fraction, finished_blocks = (
        max_group_rows(edges.sparkSession),
        0.0,
        [],
    )
    while True:
        src, dst = (
            F.when(_hash_to_unit_interval(name) >= cut_fraction, F.col(name))
            for name in ("a", "b")
        )
        roots = connected_components(edges.select(src.alias("a"), dst.alias("b")))
        keyed_edges = edges.select(
            "a", "b", F.coalesce(src, dst, F.concat("a", "b")).alias("node")
        )
        block_edges = materialize(
            salted_join(
                keyed_edges, roots, ["node"], by=["a", "b"], how="left"
            ).selectExpr("coalesce(root, node) AS block", "a", "b")
        )
        oversized = materialize(
            block_edges.groupBy("block").count().filter(F.col("count") > max_rows)
        )
        if cut_fraction >= 1 or oversized.isEmpty():
            return union_all([*finished_blocks, block_edges])
        join_oversized = partial(
            lookup_join, block_edges, oversized, ["block"], ["a", "b"]
        )
        finished_blocks.append(join_oversized("left_anti"))
        edges, cut_fraction = join_oversized("left_semi"), _CUT_GROWTH * max(
            cut_fraction, 1 / max_rows
        )


def _hash_to_unit_interval(node_col: str) -> Column:
    """Hash each node to a deterministic value in [0, 1)."""
    return F.pmod(F.xxhash64(node_col), F.lit(2**32)) / 2**32


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    shortest = F.min(F.struct(paths.drop("node").columns)).alias("least")
    return paths.groupBy("node").agg(shortest).select("node", "least.*")


def _search(blocks: DataFrame, starts: DataFrame) -> DataFrame:
    """Compute the shortest paths within each block, extending the paths in ``starts``."""
    edges = blocks.join(starts.select("block").distinct(), "block", "left_semi")
    entries = edges.unionByName(
        starts.withColumnRenamed("node", "a"), allowMissingColumns=True
    )
    return (
        entries.select("block", "a", "b", "hops", "source")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_search_blocks, "node string, hops int, source string")
    )


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = groupby(_batches_to_tuples(batches), key=itemgetter(0))
    return _tuples_to_batches(
        (path for _, entries in blocks for path in _dijkstra(entries)), _PATHS
    )


def _dijkstra(entries: Iterator[tuple]) -> Iterator[tuple]:
    adjacency, queue = defaultdict(list), []
    for _, src, dst, hops, source in entries:
        if dst is None:
            heappush(queue, (hops, source, src))
        else:
            adjacency[src].append(dst)
            adjacency[dst].append(src)
    while queue:
        hops, source, node = heappop(queue)
        if node in adjacency:
            yield node, hops, source
            for neighbour in adjacency.pop(node):
                heappush(queue, (hops + 1, source, neighbour))


def _batches_to_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _tuples_to_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)
