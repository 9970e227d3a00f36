"""DuckDB SQL fragments shared by the SQL query modules."""

from collections.abc import Iterable

from cardhouse.schemas import CARDS, TERMINALS, Dimension

OPEN_END = "TIMESTAMP '9999-12-31'"
MIN_TIMESTAMP = "TIMESTAMP '1900-01-01'"
RUN_TIMESTAMP = "TIMESTAMP '2024-03-02'"

ATTEMPT_ORDER = "trans_date, trans_id, batch_date, amt, oper_result NULLS FIRST"
REJECT_COUNT = "count(*) FILTER (oper_result = 'REJECT')"
SUCCESS_AMOUNT = (
    "coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(17, 2)"
)


def union_all(statements: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({statement})" for statement in statements)


def order_by_desc(columns: Iterable[str]) -> str:
    """Build an ORDER BY list that sorts each column descending, with nulls last."""
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns)


def version_precedence(dimension: Dimension) -> str:
    """Build the ORDER BY list that ranks overlapping versions, latest ``effective_from`` first."""
    return order_by_desc(["effective_from", *dimension.history.columns])


def current(dimension: Dimension, condition: str = "true") -> str:
    """Select each key's highest-precedence open version among those matching ``condition``."""
    return f"""(
        SELECT * FROM {dimension.history.name} WHERE effective_to = {OPEN_END} AND {condition}
        QUALIFY row_number() OVER (
            PARTITION BY {dimension.key} ORDER BY {version_precedence(dimension)}
        ) = 1
    )"""


def live(dimension: Dimension) -> str:
    """Select each key's highest-precedence open, non-deleted version."""
    return current(dimension, "deleted_flg = 'N'")


def version_as_of(
    dimension: Dimension,
    key: str,
    as_of: str,
    deleted: bool = True,
    backdate: bool = False,
) -> str:
    """Build a lateral subquery for the single version of ``key`` in effect at ``as_of``."""
    as_of = f"greatest({as_of}, h.first_start)" if backdate else as_of
    return f"""LATERAL (
        SELECT * FROM (
            SELECT *, min(effective_from) OVER (PARTITION BY {dimension.key}) AS first_start
            FROM {dimension.history.name}
        ) h
        WHERE h.{dimension.key} = {key} AND {as_of} BETWEEN h.effective_from AND h.effective_to
            AND ({deleted} OR h.deleted_flg = 'N')
        ORDER BY {version_precedence(dimension)} LIMIT 1
    )"""


def source(dimension: Dimension) -> str:
    """Select a source table with warehouse column names and trailing padding trimmed."""
    columns = []
    for name in dimension.types:
        source_name = dimension.source_names.get(name, name)
        columns.append(
            f"rtrim({source_name}, ' ') AS {name}" if name in dimension.padded else name
        )
    return f"(SELECT {', '.join(columns)}, update_dt FROM {dimension.source.name})"


def watermark(dimension: Dimension) -> str:
    """Build a scalar subquery for a table's incremental load watermark."""
    return f"""(
        SELECT coalesce(max(max_update_dt), {MIN_TIMESTAMP}) FROM load_marks
        WHERE table_name = '{dimension.name}'
    )"""


def changes(dimension: Dimension, incremental: bool = True) -> str:
    """Select source rows as staged, either incrementally from the watermark or in full."""
    return f"""(
        SELECT * REPLACE (coalesce(date_trunc('second', update_dt), {MIN_TIMESTAMP}) AS update_dt)
        FROM {source(dimension)} s
        {f"WHERE s.update_dt IS NULL OR s.update_dt > {watermark(dimension)}" if incremental else ""}
    )"""


def with_terminal_city(fact_table: str = "fact_transactions") -> str:
    """Select transactions with their terminal's ``city`` as of the transaction time."""
    return f"""(
        SELECT t.*, place.terminal_city AS city FROM {fact_table} t
        LEFT JOIN {version_as_of(TERMINALS, "t.terminal", "t.trans_date", deleted=False)} place ON true
    )"""


def successes_with_city_cte(fact_table: str = "fact_transactions") -> str:
    """Build CTE ``s``: successful transactions that have a card, with ``city`` and ``row_id``."""
    return f"""s AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_id FROM {with_terminal_city(fact_table)}
        WHERE oper_result = 'SUCCESS' AND card_num IS NOT NULL
    )"""


def in_trailing_window(seconds: int | str = 3600) -> str:
    """Build a predicate for rows ``o`` on the same card as ``t``, at most ``seconds`` before it."""
    return f"""o.card_num = t.card_num
        AND o.trans_date BETWEEN t.trans_date - to_seconds({seconds}) AND t.trans_date"""


def city_counts(fact_table: str = "fact_transactions") -> str:
    """Select successful transactions with the card's distinct city counts over the trailing hour.

    ``n_cities`` uses all rows; ``n_known`` uses only those loaded by the transaction date.
    """
    return f"""(
        WITH {successes_with_city_cte(fact_table)}
        SELECT t.*, count(DISTINCT o.city) AS n_cities,
            count(DISTINCT o.city) FILTER (o.batch_date <= t.trans_date::DATE) AS n_known
        FROM s t JOIN s o ON {in_trailing_window()} GROUP BY ALL
    )"""


def with_account(fact_table: str = "fact_transactions") -> str:
    """Add the card's ``account_num`` as of the transaction time, dropping rows without one."""
    return f"""(
        SELECT t.*, card.account_num
        FROM {fact_table} t, {version_as_of(CARDS, "t.card_num", "t.trans_date")} card
        WHERE card.account_num IS NOT NULL
    )"""


def probing_matches(relation: str, partition_by: str = "account_num") -> str:
    """Select the rows that complete an amount-probing sequence.

    The sequence is three rejects and then a success, with decreasing amounts, in under 20 minutes.
    """
    return f"""(
        SELECT *, list(oper_result) OVER w AS results, list(amt) OVER w AS amounts,
            min(trans_date) OVER w AS first_reject_dt
        FROM {relation}
        WINDOW w AS (
            PARTITION BY {partition_by}
            ORDER BY {ATTEMPT_ORDER}, card_num NULLS FIRST, terminal NULLS FIRST
            ROWS 3 PRECEDING
        )
        QUALIFY results IS NOT DISTINCT FROM ['REJECT', 'REJECT', 'REJECT', 'SUCCESS']
            AND amounts = list_reverse_sort(list_distinct(amounts))
            AND date_diff('second', first_reject_dt, trans_date) < 1200
    )"""
