"""Fraud rules with legacy join semantics, for reconciling with previously issued reports.

These joins match every stored version of an owner instead of the as-of version, so they check
superseded expiry dates and duplicate a hit for each version and blacklist entry. New reports use
``rules``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardhouse.fraud import rules
from cardhouse.fraud.attempts import (
    ATTEMPT_ORDER,
    PROBING_REJECTS,
    PROBING_SECONDS,
    detect_account_skew,
    build_attempt_lag_specs,
    expand_to_card_days,
    is_probing_success,
    prefilter_by_card_days,
    find_candidate_account_days,
)
from cardhouse.fraud.cities import (
    TRAVEL_SECONDS,
    find_hot_cards,
    filter_card_successes,
    find_multi_city_slots,
    prefilter_by_slots,
    get_card_slots,
    with_move_span,
)
from cardhouse.fraud.owners import Owners, client_identity_columns
from cardhouse.functions.outcomes import IS_REJECT
from cardhouse.functions.time import to_day, truncate_to_day
from cardhouse.operators.days import (
    build_daily_working_sets,
    compute_day_bounds,
    get_max_timestamp,
)
from cardhouse.operators.history import NOT_DELETED
from cardhouse.operators.periods import Periods, intersect, join_at
from cardhouse.operators.rows import union_all
from cardhouse.operators.sequence import with_lags
from cardhouse.operators.sieve import apply_bloom_filter
from cardhouse.operators.skew import salted_join
from cardhouse.operators.trailing import over_trailing_seconds
from cardhouse.runtime import run_concurrently, materialize
from cardhouse.sources.tables import Tables


def bad_passport(
    tables: Tables, shortlist: rules.RuleCandidates | None = None
) -> DataFrame:
    """Flag successful transactions on cards ever linked to an expired or blacklisted passport."""
    transactions, owners, latest = _get_document_rule_inputs(tables, shortlist)
    blacklist = tables.blacklist.selectExpr("passport_num AS passport", "entry_dt")
    holders = _get_holder_versions(owners).join(blacklist, "passport", "left")
    expired = _filter_expired_holders(
        holders, "least(passport_valid_to, entry_dt)", latest
    )
    cards = owners.cards.rows.filter(NOT_DELETED).select("card_num", "account_num")
    suspects = materialize(cards.join(expired, "account_num"))
    successes = rules.prefilter_suspect_successes(
        transactions, suspects, tables.traffic
    )
    hits = salted_join(successes, suspects, "card_num", tables.traffic)
    return _report(hits.filter("expiry <= trans_date"), rules.BAD_PASSPORT)


def expired_account(
    tables: Tables, shortlist: rules.RuleCandidates | None = None
) -> DataFrame:
    """Flag successful transactions where any account version or holder's passport has expired."""
    transactions, owners, latest = _get_document_rule_inputs(tables, shortlist)
    blacklist = tables.blacklist.selectExpr("passport_num AS passport")
    expired = _filter_expired_holders(
        _get_holder_versions(owners), "least(passport_valid_to, valid_to)", latest
    )
    suspects = _join_cards_to_holders(
        owners, expired.join(blacklist, "passport", "left")
    ).transform(materialize)
    successes = rules.prefilter_suspect_successes(
        transactions, suspects.rows, tables.traffic
    )
    hits = join_at(successes, suspects, "card_num", traffic=tables.traffic)
    return _report(hits.filter("expiry <= trans_date"), rules.EXPIRED_ACCOUNT)


def multi_city(
    tables: Tables, shortlist: rules.RuleCandidates | None = None
) -> DataFrame:
    """Flag all rows of a ``trans_id`` whose same-day successes span two cities within an hour.

    A successful transaction without a card contributes no city.
    """

    def with_city_metrics(df: DataFrame, partition_cols: list[str]) -> DataFrame:
        location = F.expr("IF(city IS NULL, NULL, struct(second, city))")
        latest = F.max(location).over(
            Window.partitionBy(partition_cols).orderBy("second")
        )
        recent_city = F.when(
            F.col("second") - latest["second"] <= TRAVEL_SECONDS, latest["city"]
        )
        return with_move_span(df, partition_cols).withColumn("recent_city", recent_city)

    transactions = tables.transactions
    traffic = tables.traffic
    if shortlist:
        successes = shortlist.sightings
    else:
        successes = _get_candidate_successes(
            tables, None if traffic.is_light() else _find_multi_city_slots(tables)
        )
    located = join_at(
        successes, _get_city_versions(tables), "terminal", how="left", traffic=traffic
    )
    located = located.select("trans_id", "trans_date", "card_num", "city")
    moves = over_trailing_seconds(
        located,
        "card_num",
        TRAVEL_SECONDS,
        with_city_metrics,
        busy=find_hot_cards(traffic),
        grain=["city"],
    )
    # An id matches if one row's trailing hour has two cities, or its rows have different cities.
    is_multi_city = (
        f"min(move_span) <= {TRAVEL_SECONDS} OR min(recent_city) < max(recent_city)"
    )
    alerts = materialize(
        moves.groupBy("trans_id", truncate_to_day("trans_date").alias("report_dt"))
        .agg(F.expr(is_multi_city).alias("two_cities"))
        .filter("two_cities")
    )
    if not traffic.is_light():
        transactions = apply_bloom_filter(
            transactions, ["trans_id"], alerts.select("trans_id")
        )
    flagged = transactions.join(alerts, "trans_id")
    owners = _join_cards_to_holders(tables, _get_holder_versions(tables))
    hits = join_at(flagged, owners, "card_num", traffic=traffic)
    return _report(hits, rules.MULTI_CITY, "report_dt")


def amount_probing(tables: Tables, day_bounds: DataFrame | None = None) -> DataFrame:
    """Detect amount probing in each day's working set, using owners as of the start of that day.

    Args:
        day_bounds: The result of ``compute_day_bounds``, if the caller has already materialized it.
    """
    transactions = tables.transactions
    cards = tables.cards.versions("account_num")
    daily_rows = build_daily_working_sets(transactions, PROBING_SECONDS, day_bounds)
    daily_rows = daily_rows.withColumn("report_dt", truncate_to_day("day"))
    with_account = partial(
        join_at, periods=cards, on="card_num", at="report_dt", traffic=tables.traffic
    )
    if not tables.traffic.is_light():
        rejected = with_account(daily_rows.filter(IS_REJECT))
        daily_rows = prefilter_by_card_days(
            daily_rows,
            expand_to_card_days(tables.cards, find_candidate_account_days(rejected)),
        )
    attempts = with_lags(
        with_account(daily_rows),
        ["account_num", "report_dt"],
        ATTEMPT_ORDER,
        build_attempt_lag_specs(PROBING_REJECTS),
        detect_account_skew(tables.traffic, tables.cards, per=[to_day("trans_date")]),
    )
    flagged = attempts.filter(is_probing_success(PROBING_REJECTS, PROBING_SECONDS))
    holders = intersect(
        tables.accounts.versions("client"),
        tables.clients.versions(*client_identity_columns()),
        "client",
    )
    hits = join_at(flagged, holders, "account_num", at="report_dt", how="left")
    return _report(hits, rules.AMOUNT_PROBING, "report_dt")


def find_parity_mismatches(tables: Tables) -> DataFrame:
    """Return the rules and transaction ids whose legacy and as-of hit counts differ."""
    screener = rules.Screening(tables, traffic=tables.traffic, columns=["trans_id"])
    day_bounds = materialize(compute_day_bounds(tables.transactions))
    shortlist = _build_candidates(
        tables, screener, get_max_timestamp(day_bounds, "day_last")
    )
    jobs = [partial(screener.all_hits, tables.transactions, shortlist=shortlist)]
    for rule in (bad_passport, expired_account, multi_city):
        jobs.append(partial(rule, tables, shortlist))
    jobs.append(partial(amount_probing, tables, day_bounds))
    as_of_hits, *legacy_hits = run_concurrently(tables.transactions.sparkSession, jobs)
    tagged = [as_of_hits.selectExpr("event_type", "trans_id", "false AS is_legacy")]
    tagged += [
        hits.selectExpr("event_type", "trans_id", "true AS is_legacy")
        for hits in legacy_hits
    ]
    per_id = union_all(tagged).groupBy("event_type", "trans_id")
    counts = per_id.agg(
        F.expr("count_if(NOT is_legacy) AS n_as_of"),
        F.expr("count_if(is_legacy) AS n_reference"),
    )
    return counts.filter("n_as_of != n_reference").selectExpr(
        "*",
        "CASE WHEN n_reference = 0 THEN 'only_as_of' WHEN n_as_of = 0 THEN 'only_reference' "
        "ELSE 'count' END AS difference",
    )


def _build_candidates(
    tables: Tables, screener: rules.Screening, latest: Column
) -> rules.RuleCandidates:
    """Select candidate rows once for both the legacy and as-of rules.

    As-of versions are a subset of all stored versions, so no as-of candidate is lost.
    """
    transactions = tables.transactions
    traffic = tables.traffic
    owners = screener.suspect_owners(latest)
    successes = rules.prefilter_suspect_successes(
        transactions, owners.cards.rows, traffic
    )
    if traffic.is_light():
        return rules.RuleCandidates(
            latest, owners, successes, None, _get_candidate_successes(tables, None)
        )
    slots = materialize(_find_multi_city_slots(tables))
    base_cols = ["trans_id", "trans_date", "card_num"]
    successes = materialize(successes.select(*base_cols, "oper_result"))
    city_candidates = materialize(
        _get_candidate_successes(tables, slots).select(
            *base_cols, "oper_result", "terminal"
        )
    )
    return rules.RuleCandidates(latest, owners, successes, slots, city_candidates)


def _get_document_rule_inputs(
    tables: Tables, shortlist: rules.RuleCandidates | None
) -> tuple[DataFrame, Tables | Owners, Column]:
    """Return the transactions, owner histories and latest timestamp for a document rule."""
    if shortlist:
        return shortlist.successes, shortlist.owners, shortlist.latest
    return tables.transactions, tables, get_max_timestamp(tables.transactions)


def _get_candidate_successes(
    tables: Tables, multi_city_slots: DataFrame | None
) -> DataFrame:
    """Return successful card transactions.

    If ``multi_city_slots`` is given, prefilter to rows near those slots or near a duplicate id.
    """
    successes = filter_card_successes(tables.transactions)
    if multi_city_slots is None:
        return successes
    duplicate_id_slots = get_card_slots(
        _prefilter_duplicate_ids(successes), TRAVEL_SECONDS
    )
    return prefilter_by_slots(
        successes, multi_city_slots.union(duplicate_id_slots), TRAVEL_SECONDS
    )


def _get_city_versions(tables: Tables) -> Periods:
    return tables.terminals.versions(F.expr("terminal_city AS city"), deleted=False)


def _find_multi_city_slots(tables: Tables) -> DataFrame:
    return find_multi_city_slots(
        tables.transactions, _get_city_versions(tables), TRAVEL_SECONDS, tables.traffic
    )


def _prefilter_duplicate_ids(transactions: DataFrame) -> DataFrame:
    """Return a superset of the rows whose ``trans_id`` is duplicated within the same day."""
    id_and_day = ["trans_id", to_day("trans_date").alias("day")]
    duplicates = transactions.groupBy(id_and_day).count().filter("count > 1")
    return apply_bloom_filter(transactions, id_and_day, duplicates.drop("count"))


def _get_holder_versions(owners: Tables | Owners) -> DataFrame:
    """Join every non-deleted account version to every version of its client."""
    accounts = owners.accounts.rows.filter(NOT_DELETED).select(
        "account_num", "valid_to", "client"
    )
    clients = owners.clients.rows.select(
        F.expr("client_id AS client"), *client_identity_columns(), "passport_valid_to"
    )
    return accounts.join(clients, "client")


def _filter_expired_holders(
    holders: DataFrame, expiry_sql: str, latest: Column
) -> DataFrame:
    """Keep holders whose ``expiry`` is at or before the latest transaction timestamp."""
    return holders.selectExpr(
        "account_num",
        "passport",
        "fio",
        "phone",
        f"CAST({expiry_sql} AS TIMESTAMP_NTZ) AS expiry",
    ).filter(F.col("expiry") <= latest)


def _join_cards_to_holders(owners: Tables | Owners, holders: DataFrame) -> Periods:
    cards = owners.cards.versions("account_num", deleted=False)
    return cards.transform(lambda df: df.join(holders, "account_num"))


def _report(hits: DataFrame, rule: str, *extra_cols: str) -> DataFrame:
    return rules.to_report_rows(hits.withColumn("event_type", F.lit(rule)), *extra_cols)
