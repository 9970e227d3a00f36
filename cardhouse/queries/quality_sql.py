"""DuckDB SQL equivalents of the ``quality`` queries."""

from cardhouse.quality.reconcile import COLUMN_WIDTHS
from cardhouse.queries import common_sql as sql
from cardhouse.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    DIMENSIONS,
    SOURCE_DIMENSIONS,
    TERMINALS,
    Dimension,
)


def _audit_query(dimension: Dimension) -> str:
    return f"""
    WITH h AS (SELECT {dimension.key} AS record_key, * FROM {dimension.history.name}),
    sound AS (
        SELECT *, count(*) FILTER (effective_to = {sql.OPEN_END}) OVER (PARTITION BY record_key) n_open,
            max(effective_to) OVER (
                PARTITION BY record_key ORDER BY effective_from, effective_to
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS reached
        FROM h WHERE effective_from <= effective_to
    )
    SELECT '{dimension.name}' AS table_name, *, count(*) AS n_rows FROM (
        SELECT record_key, 'inverted' AS issue FROM h WHERE effective_to < effective_from
        UNION ALL SELECT record_key, 'overlap' FROM sound WHERE effective_from <= reached
        UNION ALL SELECT record_key, 'gap' FROM sound WHERE effective_from > reached + to_seconds(1)
        UNION ALL SELECT record_key, 'many_open' FROM sound
            WHERE n_open > 1 AND effective_to = {sql.OPEN_END}
        UNION ALL SELECT DISTINCT record_key, 'none_open' FROM h
            WHERE record_key NOT IN (SELECT record_key FROM sound WHERE n_open > 0)
    ) GROUP BY ALL"""


HISTORY_AUDIT = sql.union_all(map(_audit_query, DIMENSIONS))

_TRACKED_COLUMNS = [*CLIENTS.attributes, "deleted_flg"]
_VERSION_WINDOW = "OVER (PARTITION BY client_id ORDER BY effective_from)"
_DEDUPLICATED_VERSIONS = f"""(
    SELECT * FROM dim_clients_hist QUALIFY row_number() OVER (
        PARTITION BY client_id, effective_from ORDER BY {sql.version_precedence(CLIENTS)}
    ) = 1
)"""

REPAIR_CLIENTS = f"""
SELECT * REPLACE (
    coalesce(lead(effective_from) {_VERSION_WINDOW} - to_seconds(1), {sql.OPEN_END}) AS effective_to
)
FROM (
    SELECT * FROM {_DEDUPLICATED_VERSIONS}
    QUALIFY {" OR ".join(f"({column} IS DISTINCT FROM lag({column}) {_VERSION_WINDOW})" for column in _TRACKED_COLUMNS)}
)"""

CLIENT_CHANGE_LOG = sql.union_all(
    f"""SELECT client_id, effective_from AS changed_at, '{column}' AS column_name,
        lag({column}::VARCHAR) {_VERSION_WINDOW} AS old_value, {column}::VARCHAR AS new_value
    FROM {_DEDUPLICATED_VERSIONS}
    QUALIFY row_number() {_VERSION_WINDOW} > 1 AND old_value IS DISTINCT FROM new_value"""
    for column in _TRACKED_COLUMNS
)

CLIENT_DIFFERENCES = sql.union_all(
    f"""SELECT client_id, '{column}' AS column_name, h.{column}::VARCHAR AS old_value,
        s.{column}::VARCHAR AS new_value
    FROM {sql.source(CLIENTS)} s JOIN {sql.live(CLIENTS)} h USING (client_id)
    WHERE h.{column} IS DISTINCT FROM s.{column}""" for column in CLIENTS.attributes
)

KEY_CHANGES = sql.union_all(
    f"""SELECT '{dimension.name}' AS table_name, {dimension.key} AS record_key,
        if(h.{dimension.key} IS NULL, 'new', 'vanished') AS change
    FROM {sql.source(dimension)} s FULL JOIN {sql.live(dimension)} h USING ({dimension.key})
    WHERE h.{dimension.key} IS NULL OR s.{dimension.key} IS NULL"""
    for dimension in SOURCE_DIMENSIONS
)

VANISHED_CARD_HISTORY = f"""
SELECT * FROM dim_cards_hist WHERE card_num IN (
    SELECT card_num FROM {sql.live(CARDS)} EXCEPT SELECT card_num FROM {sql.source(CARDS)}
)"""

MISSED_CHANGES = sql.union_all(
    f"""SELECT '{dimension.name}' AS table_name, {dimension.key} AS record_key,
        if(deleted_flg IS NULL, 'missing', 'stale') AS problem, update_dt
    FROM {sql.source(dimension)} s LEFT JOIN {sql.live(dimension)} h USING ({dimension.key})
    WHERE update_dt <= {sql.watermark(dimension)} AND (
        deleted_flg IS NULL
        OR {" OR ".join(f"(h.{column} IS DISTINCT FROM s.{column})" for column in dimension.attributes)}
    )""" for dimension in SOURCE_DIMENSIONS
)

SOURCE_WIDTHS = sql.union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {width} AS width,
        count(*) - count(v) AS n_null, count(DISTINCT v) AS n_distinct,
        max(length(v))::INT AS max_length, count(*) FILTER (length(v) > {width}) AS n_too_long
    FROM (SELECT rtrim({column}, ' ') AS v FROM src_{table})"""
    for table, widths in COLUMN_WIDTHS.items()
    for column, width in widths.items()
)


def _broken_links_query(
    relationship: str,
    table: str,
    foreign_key: str,
    parent: Dimension,
    validity_condition: str = "true",
) -> str:
    parent_versions = (
        f"FROM {parent.history.name} p WHERE p.{parent.key} = t.{foreign_key}"
    )
    return f"""
    SELECT *, count(*) AS n_rows FROM (
        SELECT '{relationship}' AS link, t.{foreign_key} AS ref_value,
            CASE WHEN t.{foreign_key} IS NULL THEN 'null' WHEN NOT EXISTS ({parent_versions}) THEN 'unknown'
                WHEN NOT EXISTS ({parent_versions} AND {validity_condition}) THEN 'uncovered' END AS problem
        FROM {table} t
    ) WHERE problem IS NOT NULL GROUP BY ALL"""


_VALIDITY_CONDITION = "t.trans_date BETWEEN p.effective_from AND p.effective_to"

BROKEN_LINKS = sql.union_all(
    [
        _broken_links_query(
            "transaction_card",
            "fact_transactions",
            "card_num",
            CARDS,
            _VALIDITY_CONDITION,
        ),
        _broken_links_query(
            "transaction_terminal",
            "fact_transactions",
            "terminal",
            TERMINALS,
            _VALIDITY_CONDITION,
        ),
        _broken_links_query("card_account", "dim_cards_hist", "account_num", ACCOUNTS),
        _broken_links_query("account_client", "dim_accounts_hist", "client", CLIENTS),
    ]
)

COMPACT_TRANSACTIONS = """
WITH sets AS (
    SELECT * EXCLUDE (batch_date), min(batch_date) AS batch_date, count(*) AS n_copies
    FROM fact_transactions GROUP BY ALL
)
SELECT *, n_copies < (SELECT count(*) FROM fact_transactions t WHERE t.trans_id = sets.trans_id)
    AS id_conflict
FROM sets"""

LATENESS_PROFILE = """
WITH t AS (
    SELECT trans_date::DATE AS day, (batch_date - day)::INT AS days_late, amt FROM fact_transactions
)
SELECT *,
    (SELECT avg((t.days_late <= g.days_late)::INT) FROM t WHERE t.day = g.day) AS share_arrived
FROM (
    SELECT day, days_late, count(*) AS n_rows, sum(amt)::DECIMAL(17, 2) AS total_amt
    FROM t GROUP BY ALL
) g"""
