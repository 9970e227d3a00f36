"""Transaction enrichment and activity aggregates by account, city and card."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardhouse.fraud.cities import find_hot_cards, with_city
from cardhouse.functions.outcomes import IS_REJECT, outcome_totals
from cardhouse.functions.time import HOUR, to_day, truncate_to_day
from cardhouse.operators.periods import join_at, join_chain
from cardhouse.operators.skew import Traffic
from cardhouse.operators.trailing import over_trailing_seconds
from cardhouse.schemas import TOTAL
from cardhouse.sources.tables import Tables


def enrich_transactions(tables: Tables) -> DataFrame:
    """Join each transaction to its account, client and terminal as of the transaction time.

    If a lookup has no match, its columns and those of any dependent lookups are null.
    """
    card_deleted_flag = F.expr("deleted_flg AS card_deleted_flg")
    owner_timelines = {
        "card_num": tables.cards.timeline("account_num", card_deleted_flag),
        "account_num": tables.accounts.timeline("client", "valid_to"),
        "client": tables.clients.timeline("passport_num"),
    }
    terminals = tables.terminals.timeline("terminal_type", "terminal_city")
    facts = tables.transactions.select(
        "trans_id", "trans_date", "card_num", "amt", "terminal"
    )
    enriched = join_chain(facts, owner_timelines, how="left", traffic=tables.traffic)
    return join_at(enriched, terminals, "terminal", how="left", traffic=tables.traffic)


def compute_daily_account_totals(tables: Tables) -> DataFrame:
    """Aggregate by day and account, using each card's account as of the start of the day."""
    with_day = tables.transactions.withColumn("midnight", truncate_to_day("trans_date"))
    per_card = with_day.groupBy("card_num", "midnight").agg(
        *outcome_totals("n_transactions")
    )
    per_account = (
        join_at(
            per_card, tables.cards.timeline("account_num"), "card_num", at="midnight"
        )
        .filter("account_num IS NOT NULL")
        .groupBy("midnight", "account_num")
        .agg(*_sum_outcome_totals("n_transactions"))
    )
    clients = tables.accounts.timeline("client")
    return join_at(
        per_account, clients, "account_num", at="midnight", how="left"
    ).select(
        to_day("midnight").alias("day"),
        "account_num",
        "client",
        "n_transactions",
        "n_rejects",
        "success_amt",
    )


def compute_city_turnover(tables: Tables) -> DataFrame:
    """Roll up totals by day, city and operation type.

    ``depth`` is the number of grouping columns in a row's rollup level; 0 is the grand total.
    """
    rollup_cols = ["day", "city", "oper_type"]
    base_totals = (
        with_city(tables.transactions, tables.terminals)
        .withColumn("day", to_day("trans_date"))
        .groupBy(rollup_cols)
        .agg(*outcome_totals())
    )
    depth = (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth")
    # A rollup over empty input has no grand total, so always include one row of zeros.
    zero_row = base_totals.sparkSession.range(1, numPartitions=1).selectExpr(
        "0 AS n_rows", "0 AS n_rejects", "0 AS success_amt"
    )
    rollup = base_totals.unionByName(zero_row, allowMissingColumns=True).rollup(
        rollup_cols
    )
    return (
        rollup.agg(depth, *_sum_outcome_totals("n_rows"))
        .filter("n_rows > 0 OR depth = 0")
        .select("depth", *base_totals.columns)
    )


def _sum_outcome_totals(count_col: str) -> list[Column]:
    """Return expressions that re-aggregate the columns produced by ``outcome_totals``."""
    return [
        F.sum(count_col).alias(count_col),
        F.sum("n_rejects").alias("n_rejects"),
        F.sum("success_amt").cast(TOTAL).alias("success_amt"),
    ]


def compute_card_velocity(
    transactions: DataFrame, window_seconds: int = HOUR
) -> DataFrame:
    """Return each card transaction with the card's totals over the trailing ``window_seconds``.

    A sliding frame would re-aggregate the whole window for every row. Instead, each row is added
    to running totals at its timestamp and subtracted when it expires, so the work is linear.
    """

    def add_rolling_totals(df: DataFrame, partition_cols: list[str]) -> DataFrame:
        next_second = F.lead("second").over(
            Window.partitionBy(partition_cols).orderBy("second")
        )
        events = (
            df.withColumn("following", next_second)
            .selectExpr("*", "explode(array(1, -1)) AS sign")
            .withColumn(
                "moment", F.expr(f"IF(sign = 1, second, second + {window_seconds + 1})")
            )
        )
        running_window = Window.partitionBy(partition_cols).orderBy("moment")
        # The window starts after the last expired row, or at the first row if none has expired.
        window_start = F.coalesce(
            F.max(F.expr("IF(sign = -1, following, NULL)")).over(running_window),
            F.min("second").over(running_window),
        )
        totals = {
            "n_band": F.sum(F.expr("sign * weight")).over(running_window),
            "n_rejects": F.sum(F.expr("sign * rejects")).over(running_window),
            "band_cents": F.sum(F.expr("sign * cents")).over(running_window),
            "seconds_back": F.col("second") - window_start,
        }
        return (
            events.withColumns(totals).filter("sign = 1").select(*df.columns, *totals)
        )

    id_cols = ["trans_id", "trans_date", "card_num"]
    card_transactions = transactions.filter("card_num IS NOT NULL").selectExpr(
        *id_cols,
        "1 AS weight",
        f"IF({IS_REJECT}, 1, 0) AS rejects",
        "BIGINT(amt * 100) AS cents",
    )
    rolling_totals = over_trailing_seconds(
        card_transactions,
        "card_num",
        window_seconds,
        add_rolling_totals,
        busy=find_hot_cards(Traffic(transactions)),
        summaries=[F.sum(name).alias(name) for name in ("weight", "rejects", "cents")],
    )
    amount = F.expr("CAST(band_cents * 0.01 AS DECIMAL(17, 2)) AS band_amt")
    return rolling_totals.select(
        *id_cols, "n_band", "n_rejects", amount, "seconds_back"
    )
