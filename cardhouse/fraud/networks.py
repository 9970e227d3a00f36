"""Graph analysis of clients linked by passports or phones, and of terminals linked by cards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.fraud.cities import filter_card_successes
from cardhouse.operators.graph import connected_components, find_nearest_sources
from cardhouse.operators.history import NOT_DELETED, History
from cardhouse.operators.joins import (
    is_broadcastable,
    lookup_join,
    get_shuffle_partitions,
)
from cardhouse.runtime import materialize

# Entered for clients without a phone; ignored when linking clients.
PLACEHOLDER_PHONE = "+0 000 000 00 00"

_BLOCK_ROWS = 256


def _find_shared_contacts(clients: History) -> DataFrame:
    """Return one row per client for each passport or phone ever used by multiple clients.

    Each row carries the ``first_client`` (lowest id) of its ``contact``, which connects all of
    those clients without generating every pair.
    """
    contacts = clients.rows.selectExpr(
        "client_id",
        f"""explode(array_compact(array(
            'passport:' || nullif(passport_num, ''),
            'phone:' || IF(phone IN ('', '{PLACEHOLDER_PHONE}'), NULL, phone)
        ))) AS contact""",
    )
    shared = (
        contacts.groupBy("contact")
        .agg(
            F.min("client_id").alias("first_client"),
            F.max("client_id").alias("last_client"),
        )
        .filter("first_client < last_client")
    )
    return contacts.join(shared, "contact").drop("last_client").distinct()


def find_linked_client_groups(clients: History) -> DataFrame:
    """Return the id and size of each client's connected component in the shared-contact graph."""
    components = connected_components(
        _find_shared_contacts(clients).select("client_id", "first_client")
    )
    sizes = components.groupBy(F.col("root").alias("group_id")).count()
    return (
        clients.rows.select("client_id")
        .distinct()
        .join(components, F.expr("client_id = node"), "left")
        .selectExpr("client_id", "coalesce(root, client_id) AS group_id")
        .join(sizes, "group_id", "left")
        .selectExpr("client_id", "group_id", "coalesce(count, 0) + 1 AS group_size")
    )


def compute_blacklist_distances(clients: History, blacklist: DataFrame) -> DataFrame:
    """Compute each client's distance, in shared contacts, to the nearest blacklisted client."""
    prefix = "client:"
    client_node = F.concat(F.lit(prefix), "client_id").alias("client")
    edges = materialize(_find_shared_contacts(clients).select(client_node, "contact"))
    blacklisted = clients.rows.join(blacklist, "passport_num", "left_semi").select(
        client_node
    )
    # Contacts are nodes too, so one link between clients is two hops.
    return (
        find_nearest_sources(edges, blacklisted)
        .filter(F.col("node").startswith(prefix))
        .selectExpr(
            f"substring(node, {len(prefix) + 1}) AS client_id",
            "CAST(hops / 2 AS INT) AS hops",
            f"substring(source, {len(prefix) + 1}) AS nearest_listed",
        )
    )


def find_shared_passports(clients: History) -> DataFrame:
    """Find client pairs that held the same passport concurrently, with the overlap's start and end.

    A passport's holders are hashed into blocks, and each block pair is a separate join key. This
    spreads the self-join for a hot passport across many tasks while producing each pair once.
    """
    versions = (
        clients.rows.filter(f"passport_num IS NOT NULL AND {NOT_DELETED}")
        .select("passport_num", "client_id", "effective_from", "effective_to")
        .distinct()
    )
    shared = (
        versions.groupBy("passport_num")
        .agg(
            F.ceil(F.count("*") / _BLOCK_ROWS).alias("blocks"),
            (F.min("client_id") < F.max("client_id")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    holders = materialize(
        lookup_join(versions, materialize(shared), ["passport_num"], versions.columns)
    )
    hash_block = F.pmod(F.xxhash64(*versions.columns), "blocks")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    join_keys = ["passport_num", "block_a", "block_b"]

    def build_join_side(alias: str, block_a: Column, block_b: Column) -> DataFrame:
        block_cols = block_a.alias("block_a"), block_b.alias("block_b")
        df = holders.select(
            "passport_num", *block_cols, F.struct(*versions.columns).alias(alias)
        )
        # Repartition explicitly, or size-based coalescing would put this small input in one task.
        return df.repartition(get_shuffle_partitions(df), *join_keys)

    return (
        build_join_side("a", hash_block, all_blocks)
        .join(
            build_join_side("b", all_blocks, hash_block).hint("shuffle_hash"), join_keys
        )
        .selectExpr(
            "passport_num",
            "a.client_id AS client_a",
            "b.client_id AS client_b",
            "greatest(a.effective_from, b.effective_from) AS first",
            "least(a.effective_to, b.effective_to) AS last",
        )
        .filter("client_a < client_b AND first <= last")
        .groupBy("passport_num", "client_a", "client_b")
        .agg(F.min("first").alias("shared_from"), F.max("last").alias("shared_until"))
    )


def propagate_terminal_risk(
    transactions: DataFrame,
    flagged_cards: DataFrame,
    passes: int,
    prior_weight: float = 0.5,
) -> DataFrame:
    """Propagate risk scores from flagged cards over the bipartite card-terminal graph.

    In each pass, a terminal gets the mean score of its cards. A card then gets a weighted average
    of its prior (1 if flagged, otherwise 0) and the mean score of its terminals. The edges are
    shuffled in every pass, so they use numeric surrogate keys instead of the original ids.
    """
    card_usage = (
        filter_card_successes(transactions)
        .filter("terminal IS NOT NULL")
        .select("card_num", "terminal")
    )
    priors = flagged_cards.selectExpr("card_num", "1D AS prior").distinct()
    card_ids = _assign_surrogate_keys(card_usage, "card_num", "card").join(
        materialize(priors), "card_num", "left"
    )
    terminal_ids = _assign_surrogate_keys(card_usage, "terminal", "place")
    pairs = materialize(
        card_usage.distinct()
        .join(card_ids, "card_num")
        .join(terminal_ids, "terminal")
        .selectExpr("card", "place", "coalesce(prior, 0) AS prior")
    )
    # Cluster the edges by card so that they are aggregated map-side before the shuffle.
    sort_cols = ["card", "place"]
    edges = materialize(
        pairs.repartitionByRange(*sort_cols).sortWithinPartitions(sort_cols)
    )
    terminals = materialize(
        edges.groupBy("place").agg(
            F.count("*").alias("n_cards"),
            F.expr("count_if(prior = 1) AS n_flagged_cards"),
            F.avg("prior").alias("risk"),
        )
    )
    risk = terminals.select("place", "risk")
    weighted_score = prior_weight * F.max("prior") + (1 - prior_weight) * F.avg("risk")
    can_broadcast = False
    for _ in range(passes - 1):
        # Every pass has the same number of card scores, so the first materialized size determines
        # whether later passes can broadcast them.
        scores = (
            edges.join(risk, "place").groupBy("card").agg(weighted_score.alias("score"))
        )
        scores = F.broadcast(scores) if can_broadcast else materialize(scores)
        can_broadcast = can_broadcast or is_broadcastable(scores)
        risk = materialize(
            edges.join(scores, "card")
            .groupBy("place")
            .agg(F.avg("score").alias("risk"))
        )
    terminal_counts = terminal_ids.join(terminals.drop("risk"), "place")
    return terminal_counts.join(risk, "place").drop("place")


def _assign_surrogate_keys(rows: DataFrame, key: str, surrogate_col: str) -> DataFrame:
    """Assign a unique numeric id to each distinct key, materialized so the ids stay stable."""
    keys = rows.select(key).distinct()
    return materialize(keys.withColumn(surrogate_col, F.monotonically_increasing_id()))
