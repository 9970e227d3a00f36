"""DuckDB SQL equivalents of the ``histories`` queries."""

from cardhouse.queries import common_sql as sql
from cardhouse.schemas import ACCOUNTS, CARDS, CLIENTS, SOURCE_DIMENSIONS, Dimension


def merge_actions(
    dimension: Dimension,
    changes: str,
    current: str,
    tracked_columns: list[str],
    deletes: bool,
) -> str:
    """Select each changed key's SCD2 merge ``action``, version attributes and ``start`` time."""
    key = dimension.key
    is_unchanged = " AND ".join(
        f"s.{name} IS NOT DISTINCT FROM c.{name}" for name in tracked_columns
    )
    return f"""(
        SELECT s.* EXCLUDE (update_dt),
            CASE WHEN c.{key} IS NULL THEN 'insert' WHEN deleted_flg = 'Y' THEN 'revive'
                WHEN {is_unchanged} THEN NULL WHEN update_dt > effective_from THEN 'update'
                WHEN update_dt = effective_from THEN 'overwrite' ELSE 'reject' END AS action,
            if(deleted_flg = 'Y' AND update_dt <= effective_from, {sql.RUN_TIMESTAMP}, update_dt) AS start
        FROM {changes} s LEFT JOIN {current} c ON c.{key} = s.{key} WHERE action IS NOT NULL
        UNION ALL
        SELECT {", ".join(dimension.types)}, 'delete', {sql.RUN_TIMESTAMP}
        FROM {current} ANTI JOIN {sql.source(dimension)} USING ({key})
        WHERE deleted_flg = 'N' AND {deletes}
    )"""


def merged_history(dimension: Dimension, actions: str, editable: str = "true") -> str:
    """Select the history with ``actions`` applied.

    Only open versions matching ``editable`` are modified.
    """
    is_open = f"effective_to = {sql.OPEN_END} AND {editable}"
    adds_version = "action NOT IN ('overwrite', 'reject')"
    is_overwritten = f"{is_open} AND action = 'overwrite' AND effective_from = start"
    attributes = ", ".join(
        f"if({is_overwritten}, d.{name}, h.{name}) AS {name}"
        for name in dimension.attributes
    )
    return f"""
        SELECT {dimension.key}, {attributes}, effective_from,
            if({is_open} AND {adds_version}, start - to_seconds(1), effective_to) AS effective_to,
            deleted_flg
        FROM {dimension.history.name} h LEFT JOIN {actions} d USING ({dimension.key})
        UNION ALL
        SELECT * EXCLUDE (action), {sql.OPEN_END}, if(action = 'delete', 'Y', 'N')
        FROM {actions} WHERE {adds_version}"""


def _nightly_merge_actions(dimension: Dimension) -> str:
    changes = sql.changes(dimension)
    current = sql.current(dimension)
    return merge_actions(
        dimension, changes, current, dimension.attributes, deletes=True
    )


MERGE_CLIENTS = merged_history(CLIENTS, _nightly_merge_actions(CLIENTS))
MERGE_ACCOUNTS = merged_history(ACCOUNTS, _nightly_merge_actions(ACCOUNTS))
MERGE_CARDS = merged_history(CARDS, _nightly_merge_actions(CARDS))

MERGE_PREVIEW = sql.union_all(
    f"""SELECT '{dimension.name}' AS table_name, {dimension.key} AS record_key, action,
        start AS effective_from
    FROM {_nightly_merge_actions(dimension)}""" for dimension in SOURCE_DIMENSIONS
)

ALL_ACCOUNTS = sql.changes(ACCOUNTS, incremental=False)

MERGE_ACCOUNT_EXPIRY = merged_history(
    ACCOUNTS,
    merge_actions(
        ACCOUNTS, ALL_ACCOUNTS, sql.live(ACCOUNTS), ["valid_to"], deletes=False
    ),
    editable="deleted_flg = 'N'",
)

INITIAL_CLIENT_HISTORY = f"""
SELECT * EXCLUDE (update_dt), TIMESTAMP '1900-12-31' AS effective_from, {sql.OPEN_END} AS effective_to,
    'N' AS deleted_flg
FROM {sql.source(CLIENTS)}"""

UPSERT_CLIENTS = f"""
WITH target AS (SELECT {", ".join(CLIENTS.types)} FROM {sql.live(CLIENTS)}),
updates AS (SELECT * EXCLUDE (update_dt) FROM {sql.changes(CLIENTS)})
SELECT *, if(client_id IN (SELECT client_id FROM target), 'overwritten', 'inserted') AS action
FROM updates
UNION ALL
SELECT *, 'kept' FROM target ANTI JOIN updates USING (client_id)"""

CLIENTS_AS_OF = """
SELECT * FROM dim_clients_hist
WHERE effective_from <= TIMESTAMP '2024-02-15' AND effective_to >= TIMESTAMP '2024-02-15'"""
