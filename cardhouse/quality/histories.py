"""Audit and repair SCD Type 2 history tables, and derive change logs from them."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardhouse.functions.changes import explode_column_changes, has_changed
from cardhouse.functions.time import timestamp_literal, interval_seconds
from cardhouse.operators.history import IS_OPEN, History
from cardhouse.operators.rows import greatest_per_key
from cardhouse.schemas import OPEN_END


def audit_history(history: History) -> DataFrame:
    """Return one row per ``record_key`` and ``issue``, with the number of affected rows.

    The issues are ``inverted``, ``overlap``, ``gap``, ``many_open`` and ``none_open``. Rows that
    end before they start count as inverted only.
    """
    periods_df = history.rows.groupBy(
        F.col(history.key).alias("record_key"), "effective_from", "effective_to"
    ).agg(
        F.count("*").alias("copies"), F.expr("effective_from <= effective_to AS sound")
    )
    preceding_window = (
        Window.partitionBy("record_key")
        .orderBy("effective_from", "effective_to")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_previous_end = F.max(F.expr("IF(sound, effective_to, NULL)")).over(
        preceding_window
    )
    n_open = f"sum(IF(sound AND {IS_OPEN}, copies, 0))"
    count_exprs = {
        "inverted": "sum(IF(sound, 0, copies))",
        "overlap": "sum(IF(sound, IF(effective_from <= reached, copies, copies - 1), 0))",
        "gap": "count_if(sound AND effective_from > reached + INTERVAL 1 SECOND)",
        "many_open": f"IF({n_open} > 1, {n_open}, 0)",
        "none_open": f"IF({n_open} = 0, 1, 0)",
    }
    map_entries = ", ".join(f"'{issue}', {expr}" for issue, expr in count_exprs.items())
    return (
        periods_df.withColumn("reached", max_previous_end)
        .groupBy("record_key")
        .agg(F.expr(f"map({map_entries}) AS counts"))
        .selectExpr("record_key", "explode(counts) AS (issue, n_rows)")
        .filter("n_rows > 0")
    )


def repair_history(history: History) -> DataFrame:
    """Drop unchanged versions and rebuild contiguous periods per key from ``effective_from``."""
    next_start = F.lead("effective_from").over(_version_window(history))
    return (
        _with_previous_version(history)
        .filter(F.isnull("previous") | has_changed("previous", _state(history)))
        .withColumn(
            "effective_to",
            F.coalesce(next_start - interval_seconds(1), timestamp_literal(OPEN_END)),
        )
        .drop("previous")
    )


def build_change_log(history: History) -> DataFrame:
    """Return one row for each column that changed between consecutive versions."""
    return (
        _with_previous_version(history)
        .filter("previous IS NOT NULL")
        .select(
            history.key,
            F.expr("effective_from AS changed_at"),
            explode_column_changes("previous", _state(history)),
        )
    )


def _state(history: History) -> list[str]:
    return [*history.attributes, "deleted_flg"]


def _version_window(history: History) -> WindowSpec:
    return Window.partitionBy(history.key).orderBy("effective_from")


def _with_previous_version(history: History) -> DataFrame:
    """Deduplicate by key and start time, and add the prior version's state as ``previous``."""
    versions_df = greatest_per_key(history.rows, [history.key, "effective_from"])
    previous_state = F.lag(F.struct(_state(history))).over(_version_window(history))
    return versions_df.withColumn("previous", previous_state)
