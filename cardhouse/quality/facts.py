"""Transaction fact table checks: referential integrity, duplicates and late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardhouse.functions.outcomes import total_amount
from cardhouse.functions.time import to_day
from cardhouse.operators.history import History
from cardhouse.operators.joins import salted_join
from cardhouse.operators.periods import join_at
from cardhouse.operators.rows import union_all
from cardhouse.operators.skew import Traffic
from cardhouse.schemas import OPERATION
from cardhouse.sources.tables import Tables


def find_broken_references(tables: Tables) -> DataFrame:
    """Find foreign keys that are ``null``, ``unknown``, or ``uncovered`` at transaction time."""
    cards, accounts = tables.cards, tables.accounts
    orphans = {
        "transaction_card": _find_orphans_as_of(tables, "card_num", cards),
        "transaction_terminal": _find_orphans_as_of(
            tables, "terminal", tables.terminals
        ),
        "card_account": _find_orphans(cards.rows, "account_num", accounts),
        "account_client": _find_orphans(accounts.rows, "client", tables.clients),
    }
    return union_all(
        df.select(F.lit(link).alias("link"), "*") for link, df in orphans.items()
    )


def _find_orphans_as_of(tables: Tables, foreign_key: str, parent: History) -> DataFrame:
    unmatched_df = join_at(
        tables.transactions,
        parent.coverage(),
        foreign_key,
        how="anti",
        traffic=tables.traffic,
    )
    return _find_orphans(unmatched_df, foreign_key, parent, if_known="uncovered")


def _find_orphans(
    df: DataFrame, foreign_key: str, parent: History, if_known: str | None = None
) -> DataFrame:
    parent_keys_df = parent.rows.selectExpr(
        f"`{parent.key}` AS ref_value", "true AS known"
    ).distinct()
    problem = (
        F.when(F.isnull("ref_value"), "null")
        .when(F.col("known"), if_known)
        .otherwise("unknown")
    )
    return (
        df.groupBy(F.col(foreign_key).alias("ref_value"))
        .agg(F.count("*").alias("n_rows"))
        .join(parent_keys_df, "ref_value", "left")
        .select("ref_value", problem.alias("problem"), "n_rows")
        .filter("problem IS NOT NULL")
    )


def deduplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Return one row per distinct transaction, with its earliest ``batch_date`` and ``n_copies``.

    ``id_conflict`` flags rows that share a ``trans_id`` with a different row. Deduplication and
    conflict detection share one shuffle by ID, except for hot IDs, whose rows are distributed by
    their other columns.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy(*OPERATION).agg(
            F.min("batch_date").alias("batch_date"), F.count("*").alias("n_copies")
        )

    hot_keys = Traffic(transactions).busy("trans_id")
    non_skewed_df = (
        transactions
        if hot_keys is None
        else hot_keys.flag(transactions).filter("NOT is_busy")
    )
    has_id_conflict = F.count("*").over(Window.partitionBy("trans_id")) > 1
    deduped_df = deduplicate(non_skewed_df.repartition("trans_id")).withColumn(
        "id_conflict", has_id_conflict
    )
    if hot_keys is None:
        return deduped_df
    skewed_df = deduplicate(hot_keys.flag(transactions).filter("is_busy"))
    conflict_flags_df = skewed_df.groupBy("trans_id").agg(
        F.expr("count(*) > 1 AS id_conflict")
    )
    return deduped_df.unionByName(
        salted_join(skewed_df, conflict_flags_df, ["trans_id"], by=list(OPERATION))
    )


def profile_lateness(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions by day and days late, with the cumulative share of rows received."""
    day = to_day("trans_date")
    counts_df = transactions.groupBy(
        day.alias("day"), F.datediff("batch_date", day).alias("days_late")
    ).agg(F.count("*").alias("n_rows"), total_amount().alias("total_amt"))
    day_window = Window.partitionBy("day")
    cumulative_rows = F.sum("n_rows").over(day_window.orderBy("days_late"))
    return counts_df.withColumn(
        "share_arrived", cumulative_rows / F.sum("n_rows").over(day_window)
    )
