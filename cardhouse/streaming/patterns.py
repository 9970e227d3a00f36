"""Cross-batch pattern detection on a transaction stream with out-of-order rows.

These jobs keep their state in day-partitioned tables instead of Spark's state store. A state store
holds all of a key's recent rows in one task, which a hot card would overwhelm. It also relies on an
event-time watermark, which a single future-dated row can advance past rows that have yet to arrive.

Each micro-batch is appended to a buffer. Only the affected *cells*, each a (key, time slot) pair,
are recomputed, using the same skew-safe operators as the nightly report. Differences from the
stored output are appended to it as revisions, so a result is emitted as soon as its rows arrive and
is retracted if a late row invalidates it. Rows beyond the allowed lateness go to a side table.

Keys are hashed into a bounded number of buckets, and keys in the same bucket share their cells, so
the cells of any batch can be broadcast. Recomputing an unchanged cell produces no revision.
"""

from abc import abstractmethod
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse.fraud.attempts import (
    PROBING_SECONDS,
    probes_among,
    find_candidate_account_days,
    with_account,
)
from cardhouse.fraud.bursts import (
    BURST_MAX_GAP_SECONDS,
    BURST_REJECTS,
    RETRY_WINDOW_SECONDS,
    build_daily_burst_snapshots,
    match_retries,
)
from cardhouse.fraud.cities import (
    TRAVEL_SECONDS,
    filter_card_successes,
    city_counts,
    build_city_timeline,
    find_multi_city_slots,
    prefilter_by_slots,
)
from cardhouse.functions.time import DAY, HOUR, to_day, interval_seconds, to_time_slot
from cardhouse.operators.days import expand_days, collect_distinct_dates
from cardhouse.operators.history import History
from cardhouse.operators.sequence import detect_skew
from cardhouse.operators.sieve import bit_mask, apply_bloom_filter, hash_to_word_index
from cardhouse.operators.skew import Traffic
from cardhouse.runtime import run_concurrently, materialize
from cardhouse.schemas import (
    AMOUNT,
    BOOLEAN,
    LONG,
    TEXT,
    TIMESTAMP,
    TRANSACTION,
    TableSpec,
    day_partitioned_spec,
)
from cardhouse.streaming.base import BatchLog, MicroBatchJob

MAX_DAYS_LATE = 3


class PatternStream(MicroBatchJob):
    """Buffers on-time rows and recomputes the affected cells of ``output``.

    Attributes:
        key: The grouping column for pattern detection, present in the buffer and the output.
        time: The output's event-time column, which assigns a result to its cell.
        reads: The transaction columns stored in the buffer.
        lookback, lookahead: How many seconds a pattern may extend before and after its event time.
    """

    output: TableSpec
    time: str
    key = "card_num"
    reads = tuple(TRANSACTION)
    slot_seconds = HOUR
    lookback = 0
    lookahead = 0

    def __init__(
        self, spark: SparkSession, folder: str, max_days_late: int = MAX_DAYS_LATE
    ):
        super().__init__(spark, folder)
        self._max_days_late = max_days_late
        column_types = {name: TRANSACTION[name] for name in self.reads}
        buffer_spec = day_partitioned_spec(
            "buffer", "trans_date", **(column_types | {self.key: TEXT})
        )
        revisions_spec = replace(
            self.output, types={**self.output.types, "copies": LONG}
        )
        self._buffer = BatchLog(spark, buffer_spec, folder)
        self._late = BatchLog(
            spark, TableSpec("too_late", TRANSACTION, "batch_date"), folder
        )
        self._revisions = BatchLog(spark, revisions_spec, folder)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_too_late = (
            F.datediff("batch_date", to_day("trans_date")) > self._max_days_late
        )
        on_time_df = self._relevant(batch.filter(~is_too_late))
        jobs = [
            lambda: self._buffer.append(on_time_df, batch_id, as_arrived=True),
            lambda: self._late.append(batch.filter(is_too_late), batch_id),
        ]
        run_concurrently(self.spark, jobs)
        dates = collect_distinct_dates(batch.filter(~is_too_late), to_day("trans_date"))
        appended_df = self._buffer.read(dates).filter(F.col("batch_id") == batch_id)
        cells = materialize(self._touched(appended_df))
        days = self._days_to_revise(dates)
        detected_df = self._in_cells(
            self._detect(cells, days, batch_id), self.time, cells
        )
        detected_df = detected_df.filter(to_day(self.time).isin(days))
        stored_df = self._in_cells(self._stored(days, batch_id), self.time, cells)
        deltas_df = detected_df.selectExpr(*self._shown, "1L AS copies").union(
            stored_df.selectExpr(*self._shown, "-copies")
        )
        self._revisions.append(self._net(deltas_df), batch_id)

    def results(self) -> DataFrame:
        return self._standing(self.revisions())

    def revisions(self) -> DataFrame:
        """Return the changelog by ``batch_id``: ``copies`` inserted or, if negative, retracted."""
        return self._revisions.read().drop("trans_day")

    def late_rows(self) -> DataFrame:
        """Return the rows excluded for exceeding the allowed lateness."""
        return self._late.read().select(*TRANSACTION)

    def expired_days(self, min_batch_date: date) -> list[date]:
        """Return the buffer days that no batch dated ``min_batch_date`` or later will read."""
        first_open_day = min_batch_date - timedelta(self._max_days_late)
        required_days = expand_days(
            [first_open_day], self.lookback + self.lookahead + self.slot_seconds, 0
        )
        return [day for day in self._buffer.dates() if day < required_days[0]]

    def _relevant(self, transactions: DataFrame) -> DataFrame:
        """Return the rows that can be part of a pattern, including their ``key`` column."""
        return transactions

    @abstractmethod
    def _touched(self, transactions: DataFrame) -> DataFrame:
        """Return the cells that these new rows may affect, as one row per ``bucket``."""

    @abstractmethod
    def _has_slot(self, slot: Column) -> Column:
        """Return a predicate for whether a row of ``_touched`` includes the slot."""

    @abstractmethod
    def _days_to_revise(self, dates: list[date]) -> list[date]:
        """Return the sorted output days that new rows with these dates may affect."""

    @abstractmethod
    def _detect(self, cells: DataFrame, days: list[date], batch_id: int) -> DataFrame:
        """Recompute the output from the buffer. Only rows in the given cells and days are used."""

    @property
    def _shown(self) -> list[str]:
        return [name for name in self.output.columns if name != "trans_day"]

    def _stored(self, days: list[date], batch_id: int) -> DataFrame:
        """Read the revisions of earlier batches, excluding any previous attempt at this batch."""
        return self._revisions.read(days).filter(F.col("batch_id") < batch_id)

    def _net(self, revisions: DataFrame) -> DataFrame:
        totals_df = revisions.groupBy(self._shown).agg(F.sum("copies").alias("copies"))
        return totals_df.filter("copies != 0")

    def _standing(self, revisions: DataFrame) -> DataFrame:
        exploded_df = self._net(revisions).withColumn(
            "copy", F.expr("explode(sequence(1, copies))")
        )
        return exploded_df.select(self._shown)

    def _slot(self, time: str, shift: int = 0) -> Column:
        return to_time_slot(time, self.slot_seconds, shift)

    def _bucket(self) -> Column:
        """Return the key's hash bucket. Null keys are also assigned a bucket."""
        return hash_to_word_index(F.xxhash64(self.key), self.spark).alias("bucket")

    def _with_cells(self, rows: DataFrame, cells: DataFrame) -> DataFrame:
        return rows.select("*", self._bucket()).join(F.broadcast(cells), "bucket")

    def _in_cells(self, rows: DataFrame, time: str, cells: DataFrame) -> DataFrame:
        """Filter rows to the given cells, using a broadcast join to avoid a shuffle."""
        joined_df = self._with_cells(rows, cells)
        return joined_df.filter(self._has_slot(self._slot(time))).select(rows.columns)


class WindowPatternStream(PatternStream):
    """Detects patterns bounded by ``lookback`` and ``lookahead`` around a result's event time.

    A bucket's ``slots`` column is a 64-bit mask, so slots that are 64 apart are recomputed together.
    """

    def _touched(self, transactions: DataFrame) -> DataFrame:
        slot_bounds = self._slot("trans_date", -self.lookahead), self._slot(
            "trans_date", self.lookback
        )
        cells = transactions.select(
            self._bucket(), F.explode(F.sequence(*slot_bounds)).alias("slot")
        )
        return cells.groupBy("bucket").agg(
            F.bit_or(bit_mask(F.col("slot"))).alias("slots")
        )

    def _has_slot(self, slot: Column) -> Column:
        return F.col("slots").bitwiseAND(bit_mask(slot)) != 0

    def _days_to_revise(self, dates: list[date]) -> list[date]:
        return expand_days(dates, self.lookahead, self.lookback)

    def _detect(self, cells: DataFrame, days: list[date], batch_id: int) -> DataFrame:
        slots_back, slots_ahead = (
            -(-seconds // self.slot_seconds)
            for seconds in (self.lookback, self.lookahead)
        )
        expanded_mask_sql = " | ".join(
            f"shiftleft(slots, {offset % 64}) | shiftrightunsigned(slots, {-offset % 64})"
            for offset in range(-slots_back, slots_ahead + 1)
        )
        context_cells = cells.withColumn("slots", F.expr(expanded_mask_sql))
        buffered_df = self._buffer.read(
            expand_days(days, self.lookback, self.lookahead)
        )
        return self._search(self._in_cells(buffered_df, "trans_date", context_cells))

    @abstractmethod
    def _search(self, transactions: DataFrame) -> DataFrame:
        """Return the output rows for the pattern matches in the transactions."""


class MultiCityAlerts(WindowPatternStream):
    """Flags successful transactions on a card used in two or more cities within an hour."""

    time = "event_dt"
    output = day_partitioned_spec(
        "alerts", time, trans_id=TEXT, event_dt=TIMESTAMP, card_num=TEXT, n_cities=LONG
    )
    lookback = TRAVEL_SECONDS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        terminals: History,
        max_days_late: int = MAX_DAYS_LATE,
    ):
        super().__init__(spark, folder, max_days_late)
        self._terminals = terminals
        terminals.store_timeline(deleted=False)

    def _relevant(self, transactions: DataFrame) -> DataFrame:
        return filter_card_successes(transactions)

    def _search(self, transactions: DataFrame) -> DataFrame:
        city_timeline = build_city_timeline(self._terminals)
        traffic = Traffic(transactions)
        if not traffic.is_light():
            slots = find_multi_city_slots(
                transactions, city_timeline, TRAVEL_SECONDS, traffic
            )
            transactions = prefilter_by_slots(transactions, slots, TRAVEL_SECONDS)
        counts_df = city_counts(transactions, self._terminals)
        return counts_df.filter("n_cities >= 2").withColumn(
            "event_dt", F.col("trans_date")
        )


class ProbingAlerts(WindowPatternStream):
    """Flags successful transactions that follow three rejects of decreasing amount on an account."""

    key = "account_num"
    time = "event_dt"
    output = day_partitioned_spec(
        "alerts",
        time,
        account_num=TEXT,
        trans_id=TEXT,
        event_dt=TIMESTAMP,
        amt=AMOUNT,
        first_reject_dt=TIMESTAMP,
    )
    lookback = PROBING_SECONDS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cards: History,
        max_days_late: int = MAX_DAYS_LATE,
    ):
        super().__init__(spark, folder, max_days_late)
        self._cards = cards
        cards.store_timeline()

    def _relevant(self, transactions: DataFrame) -> DataFrame:
        return with_account(transactions, self._cards, Traffic(transactions))

    def _search(self, transactions: DataFrame) -> DataFrame:
        traffic = Traffic(transactions)
        skew = detect_skew(traffic, self.key, per=[to_day("trans_date")])
        if not traffic.is_light():
            account_day_keys = [self.key, to_time_slot("trans_date", DAY)]
            transactions = apply_bloom_filter(
                transactions,
                account_day_keys,
                find_candidate_account_days(transactions),
            )
        return probes_among(transactions, skew).withColumn(
            "event_dt", F.col("trans_date")
        )


class RejectRetries(WindowPatternStream):
    """Emits every rejected transaction with any successful retries within the retry window."""

    time = "reject_dt"
    output = day_partitioned_spec(
        "retries",
        time,
        reject_id=TEXT,
        reject_dt=TIMESTAMP,
        card_num=TEXT,
        terminal=TEXT,
        amt=AMOUNT,
        retry_id=TEXT,
        retry_dt=TIMESTAMP,
    )
    lookahead = RETRY_WINDOW_SECONDS

    def _search(self, transactions: DataFrame) -> DataFrame:
        return match_retries(transactions)


class CardBursts(PatternStream):
    """Detects bursts of card activity that contain three or more rejects.

    A burst can span any number of days, so the output also stores the running totals of each
    burst that is still open at midnight. A card is recomputed from the day before its earliest new
    row, resuming from those totals.
    """

    time = "last_dt"
    output = day_partitioned_spec(
        "bursts",
        time,
        card_num=TEXT,
        first_dt=TIMESTAMP,
        last_dt=TIMESTAMP,
        n_rows=LONG,
        n_rejects=LONG,
        is_whole=BOOLEAN,
    )
    reads = ("trans_date", "card_num", "oper_result")
    slot_seconds = DAY

    def results(self) -> DataFrame:
        complete_df = super().results().filter("is_whole").drop("is_whole")
        return complete_df.filter(F.col("n_rejects") >= BURST_REJECTS)

    def _relevant(self, transactions: DataFrame) -> DataFrame:
        return transactions.filter("card_num IS NOT NULL")

    def _touched(self, transactions: DataFrame) -> DataFrame:
        previous_day_slot = F.min(self._slot("trans_date", -DAY))
        return transactions.groupBy(self._bucket()).agg(previous_day_slot.alias("eve"))

    def _has_slot(self, slot: Column) -> Column:
        return slot >= F.col("eve")

    def _days_to_revise(self, dates: list[date]) -> list[date]:
        affected_days = [
            day for day in self._buffer.dates() if dates and day >= dates[0]
        ]
        return expand_days(affected_days, DAY, 0)

    def _detect(self, cells: DataFrame, days: list[date], batch_id: int) -> DataFrame:
        stored_df = self._with_cells(self._stored(days, batch_id), cells)
        carryover_df = self._standing(
            stored_df.filter(self._slot(self.time) == F.col("eve"))
        )
        buffered_df = self._with_cells(self._buffer.read(days[1:]), cells)
        replay_df = buffered_df.filter(self._slot("trans_date") > F.col("eve"))
        is_open_at_midnight = (
            F.col("last_dt") + interval_seconds(BURST_MAX_GAP_SECONDS)
        ).cast("date") > to_day("last_dt")
        bursts_df = build_daily_burst_snapshots(replay_df, carried=carryover_df)
        return bursts_df.filter(
            is_open_at_midnight | (F.col("n_rejects") >= BURST_REJECTS)
        )
