"""Fraud desk reports built from rule hits: daily metrics, cases, top terminals and a scorecard."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardhouse.fraud.cities import filter_card_successes, with_city
from cardhouse.fraud.owners import Owners, get_blacklisted_passports
from cardhouse.fraud.rules import RULES
from cardhouse.functions.outcomes import IS_SUCCESS
from cardhouse.functions.time import (
    DAY,
    to_day,
    timestamp_literal,
    truncate_to_day,
    interval_seconds,
)
from cardhouse.operators.periods import Periods, intersect, join_at
from cardhouse.operators.sieve import apply_bloom_filter
from cardhouse.operators.skew import Traffic, salted
from cardhouse.runtime import materialize
from cardhouse.sources.tables import Tables


def daily_summary(hits: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute hit, passport and first-time passport counts and the hit rate per day and rule."""
    per_passport = hits.groupBy(
        "event_type", "passport", to_day("trans_date").alias("day")
    ).count()
    first_day = F.min("day").over(Window.partitionBy("event_type", "passport"))
    daily_metrics = (
        per_passport.withColumn("first_day", first_day)
        .groupBy("day", "event_type")
        .agg(
            F.sum("count").alias("n_hits"),
            F.count("passport").alias("n_passports"),
            F.expr(
                "count_if(passport IS NOT NULL AND day = first_day) AS n_first_time"
            ),
        )
    )
    date_spine = (
        transactions.groupBy(to_day("trans_date").alias("day"))
        .agg(F.expr(f"count_if({IS_SUCCESS}) AS n_success"))
        .withColumn("event_type", F.explode(F.lit(list(RULES))))
    )
    return (
        date_spine.join(daily_metrics, ["day", "event_type"], "left")
        .fillna(0)
        .withColumn("hit_rate", F.try_divide("n_hits", "n_success"))
        .drop("n_success")
    )


def cases(hits: DataFrame) -> DataFrame:
    """Sessionize each passport's hits into cases, which close after 24 hours without a hit.

    Hits on the same calendar day always share a case, so the window runs over one row per passport
    and day, regardless of how many hits a passport has.
    """
    passport_hits = materialize(
        hits.filter("passport IS NOT NULL").select(
            "passport",
            to_day("trans_date").alias("day"),
            "trans_date",
            "trans_id",
            "event_type",
        )
    )
    day_window = Window.partitionBy("passport").orderBy("day")
    continues_case = F.col("first_hit") <= F.lag("last_hit").over(
        day_window
    ) + interval_seconds(DAY)
    case_days = (
        passport_hits.groupBy("passport", "day")
        .agg(
            F.min("trans_date").alias("first_hit"),
            F.max("trans_date").alias("last_hit"),
        )
        .withColumn("opens", F.when(continues_case, None).otherwise(F.col("first_hit")))
        .select("passport", "day", F.max("opens").over(day_window).alias("opened_at"))
    )
    passport_hits, case_days = salted(
        passport_hits, case_days, "passport", Traffic(passport_hits)
    )
    return (
        passport_hits.join(case_days, ["passport", "day", "salt"])
        .groupBy("passport", "opened_at")
        .agg(
            F.max("trans_date").alias("last_hit_at"),
            F.count("*").alias("n_hits"),
            F.count_distinct("trans_id").alias("n_transactions"),
            F.sort_array(F.collect_set("event_type")).alias("event_types"),
        )
    )


def top_terminals(hits: DataFrame, tables: Tables, top_n: int) -> DataFrame:
    """Return each city's ``top_n`` terminals by number of transactions reported by any rule."""
    # A rule reports either all duplicates of a transaction or just one, so the maximum count across
    # rules is the number of rows reported by any rule.
    transaction_key = ["terminal", "trans_date", "card_num", "trans_id", "amt"]
    reported = (
        hits.groupBy(transaction_key)
        .agg(
            F.greatest(
                *(F.expr(f"count_if(event_type = '{rule}')") for rule in RULES)
            ).alias("n")
        )
        .selectExpr(
            "terminal", "trans_date", "n AS n_reported", "n * amt AS reported_amt"
        )
    )
    rank_window = Window.partitionBy("city").orderBy(F.desc("n_reported"), "terminal")
    top_ranked = materialize(
        with_city(reported, tables.terminals, tables.traffic)
        .groupBy("city", "terminal")
        .agg(
            F.sum("n_reported").alias("n_reported"),
            F.sum("reported_amt").cast("decimal(17,2)").alias("reported_amt"),
        )
        .filter("city IS NOT NULL AND n_reported > 0")
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
    )
    # Success counts do not affect the ranking, so they are only needed for the top terminals.
    top_keys = top_ranked.select("terminal")
    successes = tables.transactions.filter(IS_SUCCESS).select("terminal", "trans_date")
    successes = apply_bloom_filter(successes, ["terminal"], top_keys)
    terminals = tables.terminals.narrowed(top_keys)
    counts = (
        with_city(successes, terminals, tables.traffic)
        .groupBy("city", "terminal")
        .count()
    )
    return (
        top_ranked.join(counts, ["city", "terminal"], "left")
        .withColumn("n_success", F.coalesce("count", F.lit(0)))
        .select(
            "city", "position", "terminal", "n_reported", "reported_amt", "n_success"
        )
    )


def build_rule_scorecard(
    hits: DataFrame, transactions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Evaluate each rule, and their union ``any``, against fraud desk labels by ``trans_id``.

    An id's verdict is its latest label. ``n_sole`` counts confirmed ids reported by exactly one
    rule, and ``n_missed`` counts false negatives. Labels for unknown ids are ignored.
    """
    candidate_ids = apply_bloom_filter(
        transactions.select("trans_id"), ["trans_id"], labels.select("trans_id")
    )
    verdicts = (
        labels.groupBy("trans_id")
        .agg(F.max_by("verdict", "label_id").alias("verdict"))
        .join(candidate_ids.distinct(), "trans_id")
    )
    per_id = (
        hits.select("trans_id", "event_type")
        .unionByName(verdicts, allowMissingColumns=True)
        .groupBy("trans_id")
        .agg(
            F.collect_set("event_type").alias("rules"),
            F.max("verdict").alias("verdict"),
        )
    )
    is_confirmed = F.col("verdict") == "FRAUD"
    is_cleared = F.col("verdict") == "GENUINE"

    def build_metrics(event_type: str, is_flagged: Column) -> Column:
        conditions = {
            "n_flagged": is_flagged,
            "n_confirmed": is_flagged & is_confirmed,
            "n_cleared": is_flagged & is_cleared,
            "n_sole": is_flagged & is_confirmed & (F.size("rules") == 1),
            "n_missed": ~is_flagged & is_confirmed,
        }
        counts = (
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        )
        return F.struct(F.lit(event_type).alias("event_type"), *counts)

    rule_metrics = [
        build_metrics(rule, F.array_contains("rules", rule)) for rule in RULES
    ]
    return (
        per_id.agg(
            F.array(*rule_metrics, build_metrics("any", F.size("rules") > 0)).alias(
                "lines"
            )
        )
        .select(F.inline("lines"))
        .selectExpr(
            "*",
            "try_divide(n_confirmed, n_confirmed + n_cleared) AS confirmed_share",
            "try_divide(n_confirmed, n_confirmed + n_missed) AS recall",
        )
    )


def rescreen_transactions(tables: Tables, new_entries: DataFrame) -> DataFrame:
    """Return past successful transactions that become suspect under new blacklist entries.

    A new entry applies from its date until the stored blacklist covers the passport, so ownership
    periods are clipped to those intervals before any transaction is read.
    """
    uncovered_periods = (
        new_entries.groupBy("passport_num")
        .agg(F.min("entry_dt").alias("listed_dt"))
        .join(get_blacklisted_passports(tables.blacklist), "passport_num", "left")
        .filter("(blocked_from <= listed_dt) IS NOT TRUE")
        .select(
            "passport_num",
            "listed_dt",
            truncate_to_day("listed_dt").alias("valid_from"),
            F.coalesce(
                truncate_to_day("blocked_from") - interval_seconds(1),
                timestamp_literal(datetime.max),
            ).alias("valid_until"),
        )
    )
    owners = Owners(tables)
    holders = intersect(
        owners.holder, Periods(uncovered_periods, "passport_num"), "passport"
    )
    suspects = intersect(owners.any_card, holders, "account_num").transform(materialize)
    successes = filter_card_successes(tables.transactions)
    return join_at(successes, suspects, "card_num", traffic=tables.traffic).selectExpr(
        "trans_id", "trans_date AS event_dt", "passport", "listed_dt"
    )
