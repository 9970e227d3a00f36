"""Reconcile the source system with the warehouse."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardhouse.functions.changes import explode_column_changes, has_changed
from cardhouse.functions.time import timestamp_literal
from cardhouse.operators.history import IS_LIVE, History

# The widths, in characters, that downstream systems allow for the source's text columns.
COLUMN_WIDTHS = {
    "clients": {
        "client_id": 10,
        "last_name": 20,
        "first_name": 20,
        "patronymic": 20,
        "passport_num": 15,
        "phone": 16,
    },
    "accounts": {"account": 20, "client": 10},
    "cards": {"card_num": 20, "account": 20},
}


def diff_attributes(source_df: DataFrame, history: History) -> DataFrame:
    """Return one row per attribute that differs between a source row and its live version."""
    joined_df = _join_live_version(source_df, history, "inner")
    return joined_df.select(
        history.key, explode_column_changes("live", history.attributes)
    )


def find_missed_changes(
    source_df: DataFrame, history: History, watermark: datetime
) -> DataFrame:
    """Find source rows that are ``missing`` or ``stale`` in the history.

    Only rows at or before the watermark are checked, since incremental loads will skip them.
    """
    before_watermark_df = source_df.filter(
        F.col("update_dt") <= timestamp_literal(watermark)
    )
    problem = F.when(F.isnull("live"), "missing").when(
        has_changed("live", history.attributes), "stale"
    )
    return (
        _join_live_version(before_watermark_df, history, "left")
        .select(
            F.col(history.key).alias("record_key"),
            problem.alias("problem"),
            "update_dt",
        )
        .filter("problem IS NOT NULL")
    )


def diff_keys(source_keys_df: DataFrame, history: History) -> DataFrame:
    """Return keys that are ``new`` in the source and live keys that have ``vanished`` from it."""
    key_expr = f"`{history.key}` AS record_key"
    all_keys_df = source_keys_df.selectExpr(key_expr, "true AS in_source").unionByName(
        history.rows.filter(IS_LIVE).selectExpr(key_expr, "false AS in_source")
    )
    change_expr = """CASE
        WHEN bool_and(in_source) THEN 'new'
        WHEN NOT bool_or(in_source) THEN 'vanished'
    END"""
    changes_df = all_keys_df.groupBy("record_key").agg(
        F.expr(change_expr).alias("change")
    )
    return changes_df.filter("change IS NOT NULL")


def get_deleted_key_versions(source_keys_df: DataFrame, history: History) -> DataFrame:
    """Return all stored versions of live keys that no longer exist in the source."""
    deleted_keys_df = history.live_keys().join(source_keys_df, history.key, "left_anti")
    return history.rows.join(deleted_keys_df, history.key, "left_semi")


def profile_column_widths(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Count null, distinct and over-length values per text column, ignoring trailing spaces."""
    profile_structs = ", ".join(f"""struct(
            '{name}' AS column_name,
            {width} AS width,
            count_if(`{name}` IS NULL) AS n_null,
            count(DISTINCT `{name}`) AS n_distinct,
            max(length(`{name}`)) AS max_length,
            count_if(length(`{name}`) > {width}) AS n_too_long
        )""" for name, width in widths.items())
    trimmed_df = df.select(*(F.rtrim(name).alias(name) for name in widths))
    return trimmed_df.agg(F.expr(f"array({profile_structs}) AS profile")).select(
        F.inline("profile")
    )


def _join_live_version(source_df: DataFrame, history: History, how: str) -> DataFrame:
    live_df = history.live().select(
        history.key, F.struct(history.attributes).alias("live")
    )
    return source_df.join(live_df, history.key, how)
