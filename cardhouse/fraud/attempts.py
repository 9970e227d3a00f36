"""Detect balance probing in each account's sequence of transaction attempts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardhouse.functions.outcomes import IS_REJECT, IS_SUCCESS
from cardhouse.functions.time import DAY, MINUTE, to_day, to_time_slot
from cardhouse.operators.days import expand_to_day_groups
from cardhouse.operators.history import History
from cardhouse.operators.periods import join_at
from cardhouse.operators.sequence import (
    SkewProfile,
    detect_skew,
    with_slice_id,
    with_lags,
)
from cardhouse.operators.sieve import apply_bloom_filter
from cardhouse.operators.skew import Traffic, code_of
from cardhouse.runtime import materialize

# A probe is PROBING_REJECTS rejects followed by a success, all in under PROBING_SECONDS.
PROBING_SECONDS = 20 * MINUTE
PROBING_REJECTS = 3

ATTEMPT_ORDER = ("trans_date", "trans_id", "batch_date", "amt", "oper_result")


def with_account(
    transactions: DataFrame, cards: History, traffic: Traffic
) -> DataFrame:
    """Add the card's ``account_num`` as of the transaction time, dropping rows without one."""
    joined = join_at(
        transactions, cards.timeline("account_num"), "card_num", traffic=traffic
    )
    return joined.filter("account_num IS NOT NULL")


def detect_account_skew(
    traffic: Traffic, cards: History, per: Sequence[Column] = ()
) -> SkewProfile:
    """Detect accounts with too many rows for a single task, overall or ``per`` group."""

    def add_account(df: DataFrame) -> DataFrame:
        return join_at(df, cards.coverage("account_num"), "card_num")

    return detect_skew(traffic, "account_num", per, add_account)


def build_attempt_lag_specs(num_lags: int) -> dict[str, tuple[str, int]]:
    """Build ``{alias: (column, offset)}`` lag specs for the previous ``num_lags`` attempts.

    The specs cover the result and amount of each attempt, and the timestamp of the earliest.
    """
    lag_specs = {}
    for offset in range(1, num_lags + 1):
        lag_specs[f"prev_r_{offset}"] = ("oper_result", offset)
        lag_specs[f"prev_a_{offset}"] = ("amt", offset)
    return {**lag_specs, f"prev_date_{num_lags}": ("trans_date", num_lags)}


def is_probing_success(num_rejects: int, window_seconds: int) -> Column:
    """Return a predicate matching a success that follows rejects, with strictly decreasing amounts.

    Requires the lag columns defined by ``build_attempt_lag_specs``.
    """
    amount_cols = ["amt", *(f"prev_a_{offset}" for offset in range(1, num_rejects + 1))]
    conditions = [
        IS_SUCCESS,
        *(f"prev_r_{offset} = 'REJECT'" for offset in range(1, num_rejects + 1)),
        *(
            f"{later} < {earlier}"
            for later, earlier in zip(amount_cols, amount_cols[1:])
        ),
        f"trans_date < prev_date_{num_rejects} + INTERVAL {window_seconds} SECONDS",
    ]
    return F.expr(" AND ".join(conditions))


def with_previous_attempts(
    transactions: DataFrame, cards: History, num_lags: int = PROBING_REJECTS
) -> DataFrame:
    """Add lag columns for the account's previous ``num_lags`` attempts, with no time limit."""
    traffic = Traffic(transactions)
    return with_lags(
        with_account(transactions.select("card_num", *ATTEMPT_ORDER), cards, traffic),
        ["account_num"],
        ATTEMPT_ORDER,
        build_attempt_lag_specs(num_lags),
        detect_account_skew(traffic, cards),
    )


def find_probing_successes(
    transactions: DataFrame,
    cards: History,
    num_rejects: int = PROBING_REJECTS,
    window_seconds: int = PROBING_SECONDS,
    tie_break: Sequence[str] = (),
    traffic: Traffic | None = None,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Find successes that directly follow ``num_rejects`` rejects, with decreasing amounts.

    The whole sequence must span less than ``window_seconds``.

    Args:
        tie_break: Extra sort columns, for callers that need deterministic values in columns
            outside ``ATTEMPT_ORDER``.
        outline: Precomputed ``Traffic.outline`` of the transactions, used to read the rejects.
    """
    traffic = traffic or Traffic(transactions)
    skew = detect_account_skew(traffic, cards, per=[to_day("trans_date")])
    if num_rejects and not traffic.is_light():
        accounts = cards.coverage(code_of("account_num").alias("account_num")).coded()
        rejects = (
            traffic.outline(transactions) if outline is None else outline
        ).filter(IS_REJECT)
        rejects = join_at(rejects, accounts, "card_code", traffic=traffic)
        card_days = materialize(
            expand_to_card_days(
                cards,
                find_candidate_account_days(rejects, num_rejects, window_seconds),
                code_of,
            )
        )
        transactions = prefilter_by_card_days(transactions, card_days)
        cards = cards.narrowed(card_days.select("card_num"))
    attempts = with_account(transactions, cards, traffic)
    return probes_among(attempts, skew, num_rejects, window_seconds, tie_break)


def find_candidate_account_days(
    attempts: DataFrame,
    num_rejects: int = PROBING_REJECTS,
    window_seconds: int = PROBING_SECONDS,
) -> DataFrame:
    """Find the ``account_num`` and epoch ``day`` pairs that a probe could overlap.

    Only reject counts are used, so any false match caused by filtering out attempts also falls on
    these days. A search that includes all attempts from these days is therefore exact.
    """
    slot_seconds = max(window_seconds, 1)
    end_slots = F.sequence(
        to_time_slot("trans_date", slot_seconds),
        to_time_slot("trans_date", slot_seconds, window_seconds),
    )
    start_expr = f"(slot - 1) * {slot_seconds}"
    end_expr = f"((slot + 1) * {slot_seconds} - 1)"
    days_expr = f"sequence(floor({start_expr} / {DAY}), floor({end_expr} / {DAY}))"
    return (
        attempts.filter(IS_REJECT)
        .select("account_num", F.explode(end_slots).alias("slot"))
        .groupBy("account_num", "slot")
        .count()
        .filter(F.col("count") >= num_rejects)
        .selectExpr("account_num", f"explode({days_expr}) AS day")
        .distinct()
    )


def expand_to_card_days(
    cards: History, days: DataFrame, encode_key: Callable[[str], Column] = F.col
) -> DataFrame:
    """Expand ``find_candidate_account_days`` output to every card each account has ever had.

    Args:
        encode_key: Encodes the account column to match the join key in ``days``. By default, the
            column is used unchanged.
    """
    days = materialize(days)
    card_accounts = cards.rows.select(
        "card_num", encode_key("account_num").alias("account")
    )
    card_accounts = apply_bloom_filter(
        card_accounts, ["account"], days.select("account_num")
    )
    return card_accounts.join(days, F.expr("account <=> account_num")).select(
        "card_num", "day"
    )


def prefilter_by_card_days(transactions: DataFrame, days: DataFrame) -> DataFrame:
    """Filter transactions to the card-day pairs from ``expand_to_card_days``.

    Uses a Bloom filter, so a few false positives may remain.
    """
    return apply_bloom_filter(
        transactions, ["card_num", to_time_slot("trans_date", DAY)], days
    )


def probes_among(
    attempts: DataFrame,
    skew: SkewProfile,
    num_rejects: int = PROBING_REJECTS,
    window_seconds: int = PROBING_SECONDS,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Apply the ``find_probing_successes`` rule to rows that already have ``account_num``."""
    lagged = with_lags(
        expand_to_day_groups(attempts, window_seconds),
        ["account_num", "group_day"],
        [*ATTEMPT_ORDER, *tie_break],
        build_attempt_lag_specs(num_rejects),
        skew,
    )
    return lagged.filter(
        ~F.col("is_lookback") & is_probing_success(num_rejects, window_seconds)
    ).select(*attempts.columns, F.expr(f"prev_date_{num_rejects} AS first_reject_dt"))


def find_probing_runs(
    transactions: DataFrame,
    cards: History,
    min_rejects: int = PROBING_REJECTS,
    max_gap_seconds: int = PROBING_SECONDS,
) -> DataFrame:
    """Find maximal runs of rejects with decreasing amounts.

    ``paid_out`` marks runs that ended in a success for a smaller amount.

    An attempt is ``linked`` if it continues the run of the preceding reject. Linked attempts are
    first merged into segments within each slice. Segments that may cross a slice boundary (at
    most two per slice) are merged in a second pass, so no group holds all attempts of a hot
    account.
    """
    linked_expr = f"""(
        prev_r_1 = 'REJECT' AND ({IS_REJECT} OR {IS_SUCCESS}) AND amt < prev_a_1
        AND trans_date < prev_date_1 + INTERVAL {max_gap_seconds} SECONDS
    ) IS TRUE"""
    traffic = Traffic(transactions)
    skew = detect_account_skew(traffic, cards)
    attempt_struct = F.struct(*ATTEMPT_ORDER)
    attempts = with_account(transactions, cards, traffic).select(
        "account_num", *ATTEMPT_ORDER
    )
    run_attempts = (
        with_lags(
            attempts, ["account_num"], ATTEMPT_ORDER, build_attempt_lag_specs(1), skew
        )
        .withColumn("linked", F.expr(linked_expr))
        .filter(f"linked OR {IS_REJECT}")
    )
    initial_segments = with_slice_id(
        run_attempts, ["account_num", *ATTEMPT_ORDER, F.desc("linked")], skew
    ).select(
        "account_num",
        "slice",
        "linked",
        attempt_struct.alias("head"),
        F.when(F.expr(IS_REJECT), attempt_struct).alias("tail"),
        F.expr(f"IF({IS_REJECT}, 1, 0) AS n_rejects"),
        F.expr(f"{IS_SUCCESS} AS paid_out"),
    )
    segments = _merge_linked_segments(initial_segments, ["account_num", "slice"])
    is_boundary = F.expr("linked OR is_last")
    runs = segments.filter(~is_boundary).drop("slice")
    runs = runs.unionByName(
        _merge_linked_segments(segments.filter(is_boundary), ["account_num"])
    )
    return runs.filter(F.col("n_rejects") >= min_rejects).selectExpr(
        "account_num",
        "head.trans_date AS first_dt",
        "tail.trans_date AS last_dt",
        "n_rejects",
        "head.amt AS first_amt",
        "tail.amt AS last_amt",
        "paid_out",
    )


def _merge_linked_segments(segments: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Merge each linked segment into the preceding segment in its partition.

    Among duplicate attempts, only the first can be linked and only the last can be continued.
    The tie-breaker columns restore that order.
    """
    window = Window.partitionBy(partition_cols).orderBy(
        "head", F.desc("linked"), "n_rejects", "paid_out"
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_run_ids = segments.withColumns(
        {
            "run": F.count_if(~F.col("linked")).over(running_window),
            "is_last": F.lead("linked").over(window).isNull(),
        }
    )
    return with_run_ids.groupBy(*partition_cols, "run").agg(
        F.bool_and("linked").alias("linked"),
        F.bool_or("is_last").alias("is_last"),
        F.min("head").alias("head"),
        F.max("tail").alias("tail"),
        F.sum("n_rejects").alias("n_rejects"),
        F.bool_or("paid_out").alias("paid_out"),
    )
