"""Resolve transaction cities and detect impossible travel between them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardhouse.functions.outcomes import IS_SUCCESS
from cardhouse.functions.time import HOUR, to_day, to_epoch_seconds, to_time_slot
from cardhouse.operators.history import History
from cardhouse.operators.joins import lookup_join
from cardhouse.operators.periods import Periods, join_at
from cardhouse.operators.sieve import apply_bloom_filter, with_unambiguous_label
from cardhouse.operators.skew import HotKeys, Traffic, code_of
from cardhouse.operators.trailing import over_trailing_seconds
from cardhouse.runtime import materialize

# Using a card in two cities within this interval counts as impossible travel.
TRAVEL_SECONDS = HOUR

_WINDOWS_PER_SLOT = 6
_SIGHTING = [
    "trans_id",
    "trans_date",
    "card_num",
    "batch_date",
    "oper_result",
    "terminal",
]


def build_city_timeline(terminals: History) -> Periods:
    """Build each terminal's ``city`` timeline, excluding periods when it was deleted."""
    return terminals.timeline(F.expr("terminal_city AS city"), deleted=False)


def with_city(
    transactions: DataFrame, terminals: History, traffic: Traffic | None = None
) -> DataFrame:
    """Add the terminal's ``city`` as of the transaction time, or null if unknown.

    Args:
        traffic: Existing profile for detecting hot terminals, to avoid resampling the transactions.
    """
    traffic = traffic or Traffic(transactions)
    return join_at(
        transactions,
        build_city_timeline(terminals),
        "terminal",
        how="left",
        traffic=traffic,
    )


def filter_card_successes(transactions: DataFrame) -> DataFrame:
    """Return successful transactions with a non-null ``card_num``."""
    return transactions.filter(f"{IS_SUCCESS} AND card_num IS NOT NULL")


def find_hot_cards(traffic: Traffic) -> HotKeys | None:
    """Find cards with too many rows in a day for a single task to sort."""
    return traffic.busy("card_num", per=[to_day("trans_date")])


def get_card_slots(successes: DataFrame, window_seconds: int) -> DataFrame:
    """Return each row's hashed ``card`` and time ``slot``, as used by ``prefilter_by_slots``."""
    return successes.select(_card_slot_columns(window_seconds))


def find_multi_city_slots(
    transactions: DataFrame,
    city_timeline: Periods,
    window_seconds: int,
    traffic: Traffic,
) -> DataFrame:
    """Find candidate slots where a card has successes in two cities within ``window_seconds``.

    The result is a superset of the ``get_card_slots`` output for the actual hits.

    Most cards stay in one city and can be ruled out using only three numeric columns. Most
    terminals also stay in one city, so their rows get a city without a shuffle.
    """
    _, first_slot = _card_slot_columns(window_seconds)
    _, last_slot = _card_slot_columns(window_seconds, shift=window_seconds)
    encoded_timeline = city_timeline.coded().transform(
        lambda rows: _encode_cities(rows, city_timeline.key)
    )
    city_lookup = encoded_timeline.rows.select(encoded_timeline.key, "city_no").fillna(
        0, "city_no"
    )
    successes = (
        traffic.outline(transactions).filter(IS_SUCCESS).drop("oper_result").dropna()
    )
    labeled = with_unambiguous_label(successes, "terminal_code", city_lookup)
    unresolved = labeled.filter("city_no IS NULL").drop("city_no")
    return (
        labeled.filter("city_no IS NOT NULL")
        .unionByName(
            join_at(unresolved, encoded_timeline, "terminal_code", traffic=traffic)
        )
        .withColumn("slot", F.explode(F.sequence(first_slot, last_slot)))
        .groupBy(F.col("card_code").alias("card"), "slot")
        .agg(F.expr("min(city_no) < max(city_no) AS is_mixed"))
        .filter("is_mixed")
        .select("card", "slot")
    )


def prefilter_by_slots(
    transactions: DataFrame, slots: DataFrame, window_seconds: int
) -> DataFrame:
    """Filter to successful card transactions in ``slots`` or the preceding ``window_seconds``.

    Applies a Bloom filter on each slot and the previous one, so extra rows may remain.
    """
    slot_keys = slots.selectExpr("card", "explode(array(slot - 1, slot))")
    return apply_bloom_filter(
        filter_card_successes(transactions),
        _card_slot_columns(window_seconds),
        slot_keys,
    )


def with_move_span(
    rows: DataFrame,
    partition_cols: list[str],
    city: str = "city",
    name: str = "move_span",
) -> DataFrame:
    """Add the shortest lookback from each row, in seconds, that covers two distinct cities.

    Ignoring null cities, an interval contains two cities if and only if two consecutive rows
    differ, so tracking when the card last left a city is sufficient. The result applies to any
    window length.
    """
    time_window = _window_by_second(partition_cols)
    preceding_window = time_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_city = F.last(city, ignorenulls=True).over(preceding_window)
    prev_city_time = F.max(F.when(F.isnotnull(city), F.col("second"))).over(
        preceding_window
    )
    return (
        rows.withColumn("left_at", F.when(prev_city != F.col(city), prev_city_time))
        .withColumn(name, F.col("second") - F.max("left_at").over(time_window))
        .drop("left_at")
    )


def card_moves(
    transactions: DataFrame,
    terminals: History,
    window_seconds: int = TRAVEL_SECONDS,
    traffic: Traffic | None = None,
) -> DataFrame:
    """Return successful card transactions with ``city``, ``move_span`` and ``city_changed``.

    ``city_changed`` is true if the card has successes in at least two cities in the trailing
    ``window_seconds``. ``move_span`` is exact up to that window length.
    """
    traffic = traffic or Traffic(transactions)
    successes = with_city(filter_card_successes(transactions), terminals, traffic)
    moves = over_trailing_seconds(
        successes,
        "card_num",
        window_seconds,
        with_move_span,
        busy=find_hot_cards(traffic),
        grain=["city"],
    )
    return moves.withColumn(
        "city_changed", F.expr(f"(move_span <= {window_seconds}) IS TRUE")
    )


def city_counts(
    transactions: DataFrame, terminals: History, window_seconds: int = TRAVEL_SECONDS
) -> DataFrame:
    """Return successful card transactions with a rolling distinct city count, ``n_cities``.

    A city is counted from the first row of a visit until the visit's last row falls outside the
    trailing ``window_seconds``, which turns the distinct count into a running sum.
    """

    def add_city_count(rows: DataFrame, partition_cols: list[str]) -> DataFrame:
        city_window = _window_by_second([*partition_cols, "city"])

        def is_visit_boundary(gap: Column) -> Column:
            return F.isnotnull("city") & F.coalesce(gap > window_seconds, F.lit(True))

        visits = rows.withColumns(
            {
                "arrives": is_visit_boundary(
                    F.col("second") - F.lag("second").over(city_window)
                ),
                "departs": is_visit_boundary(
                    F.lead("second").over(city_window) - F.col("second")
                ),
            }
        )
        events = visits.selectExpr(
            "*", "explode(IF(departs, array(false, true), array(false))) AS is_exit"
        ).withColumn(
            "moment", F.expr(f"IF(is_exit, second + {window_seconds + 1}, second)")
        )
        delta = F.expr("IF(is_exit, -1, IF(arrives, 1, 0))")
        running_window = Window.partitionBy(partition_cols).orderBy("moment")
        with_counts = events.withColumn("n_cities", F.sum(delta).over(running_window))
        return with_counts.filter("NOT is_exit").select(*rows.columns, "n_cities")

    traffic = Traffic(transactions)
    successes = _get_successes_with_city(transactions, terminals, traffic)
    return over_trailing_seconds(
        successes,
        "card_num",
        window_seconds,
        add_city_count,
        busy=find_hot_cards(traffic),
        grain=["city"],
    )


def with_other_city_evidence(
    transactions: DataFrame, terminals: History, window_seconds: int = TRAVEL_SECONDS
) -> DataFrame:
    """Pair each success with the card's latest success in another city in the trailing window.

    The match is the card's most recent row if that row is in another city, and otherwise the row
    just before the last city change. Rows with no known city or no match are dropped.
    """

    def add_other_city(rows: DataFrame, partition_cols: list[str]) -> DataFrame:
        event = F.struct("second", "trans_id", "city")
        event_window = Window.partitionBy(partition_cols).orderBy(
            "second", "trans_id", "city"
        )
        departure = F.expr("IF(before.city != city, before, NULL)")
        return (
            rows.withColumn("before", F.lag(event).over(event_window))
            .withColumns(
                {
                    "latest": F.max(event).over(_window_by_second(partition_cols)),
                    "departure": F.max(departure).over(
                        _window_by_second(partition_cols)
                    ),
                }
            )
            .select(
                *rows.columns,
                F.expr("IF(latest.city != city, latest, departure) AS other"),
            )
        )

    traffic = Traffic(transactions)
    successes = _get_successes_with_city(transactions, terminals, traffic).filter(
        "city IS NOT NULL"
    )
    paired = over_trailing_seconds(
        successes,
        "card_num",
        window_seconds,
        add_other_city,
        busy=find_hot_cards(traffic),
        grain=["city"],
        summaries=[F.max("trans_id").alias("trans_id")],
    )
    return paired.select(
        "trans_id",
        "trans_date",
        "card_num",
        "city",
        F.expr("other.trans_id AS other_trans_id"),
        F.expr("other.city AS other_city"),
        (to_epoch_seconds("trans_date") - F.col("other.second")).alias("seconds_apart"),
    ).filter(F.col("seconds_apart") <= window_seconds)


def find_late_arrival_hits(
    transactions: DataFrame, terminals: History, window_seconds: int = TRAVEL_SECONDS
) -> DataFrame:
    """Find impossible-travel hits that the daily report missed because of late-arriving data.

    ``reason`` is ``row_late`` if the flagged transaction arrived after its transaction date, and
    ``evidence_late`` if the transaction in the other city arrived after that date.
    """

    def add_move_spans(rows: DataFrame, partition_cols: list[str]) -> DataFrame:
        with_known_city = rows.withColumn(
            "known_city", F.expr("IF(batch_date <= group_day, city, NULL)")
        )
        spans = with_move_span(
            with_move_span(with_known_city, partition_cols),
            partition_cols,
            "known_city",
            "known_span",
        )
        return spans.drop("known_city")

    traffic = Traffic(transactions)
    spans = over_trailing_seconds(
        _get_successes_with_city(transactions, terminals, traffic),
        "card_num",
        window_seconds,
        add_move_spans,
        busy=find_hot_cards(traffic),
        grain=["city", "batch_date"],
    )
    reason = F.when(F.col("batch_date") > to_day("trans_date"), "row_late").when(
        F.expr(f"(known_span <= {window_seconds}) IS NOT TRUE"), "evidence_late"
    )
    return (
        spans.filter(F.col("move_span") <= window_seconds)
        .select(
            "trans_id", "trans_date", "card_num", "batch_date", reason.alias("reason")
        )
        .filter("reason IS NOT NULL")
    )


def sweep_window_lengths(
    transactions: DataFrame, terminals: History, window_lengths: Sequence[int]
) -> DataFrame:
    """Count daily impossible-travel hits and flagged cards for each window length, in seconds."""
    moves = card_moves(transactions.select(_SIGHTING), terminals, max(window_lengths))
    per_card = moves.groupBy(
        to_day("trans_date").alias("day"), F.expr("IF(city_changed, card_num, NULL)")
    ).agg(
        *(
            F.expr(f"count_if(move_span <= {length}) AS hits_{length}")
            for length in window_lengths
        )
    )
    metrics = (
        F.struct(
            F.lit(length).alias("window_seconds"),
            F.expr(f"sum(hits_{length}) AS n_hits"),
            F.expr(f"count_if(hits_{length} > 0) AS n_cards"),
        )
        for length in window_lengths
    )
    return (
        per_card.groupBy("day")
        .agg(F.array(*metrics).alias("figures"))
        .select("day", F.inline("figures"))
        .select("window_seconds", "day", "n_hits", "n_cards")
    )


def _get_successes_with_city(
    transactions: DataFrame, terminals: History, traffic: Traffic
) -> DataFrame:
    """Return successful card transactions with their ``city``, pruning unused columns."""
    successes = with_city(
        filter_card_successes(transactions.select(_SIGHTING)), terminals, traffic
    )
    return successes.drop("oper_result", "terminal")


def _encode_cities(periods: DataFrame, key: str) -> DataFrame:
    """Dictionary-encode ``city`` as ``city_no``, giving the most frequent cities the lowest IDs."""
    by_frequency = (
        periods.select("city")
        .dropna()
        .groupBy("city")
        .count()
        .sort(F.desc("count"), "city")
    )
    city_ids = by_frequency.selectExpr(
        "city", "monotonically_increasing_id() + 1 AS city_no"
    )
    return lookup_join(
        periods, materialize(city_ids), ["city"], by=[key], how="left"
    ).drop("city")


def _card_slot_columns(window_seconds: int, shift: int = 0) -> list[Column]:
    slot = to_time_slot("trans_date", _WINDOWS_PER_SLOT * max(window_seconds, 1), shift)
    return [code_of("card_num").alias("card"), slot.alias("slot")]


def _window_by_second(partition_cols: list[str]) -> WindowSpec:
    """Return a window ordered by ``second``, whose default range frame includes tied rows."""
    return Window.partitionBy(partition_cols).orderBy("second")
