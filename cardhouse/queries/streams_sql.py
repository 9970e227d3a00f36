"""DuckDB SQL that reproduces the final results of the ``streams`` queries."""

from cardhouse.queries import common_sql as sql
from cardhouse.queries.fraud_sql import HITS
from cardhouse.queries.histories_sql import ALL_ACCOUNTS, merge_actions, merged_history
from cardhouse.queries.loads_sql import DROP_FILES, PARSED_LINES
from cardhouse.schemas import ACCOUNTS

_TIMELY = "(FROM fact_transactions WHERE batch_date - trans_date::DATE <= 3)"

INGEST_FILES = f"""
SELECT file_path, files.batch_date, count(line_no) - count(reason) AS n_loaded,
    count(reason) AS n_quarantined,
    coalesce(sum(amt) FILTER (reason IS NULL), 0)::DECIMAL(17, 2) AS total_amt
FROM ({DROP_FILES}) files LEFT JOIN {PARSED_LINES} USING (file_path)
WHERE files.kind = 'transactions' AND files.status = 'pending' GROUP BY ALL"""

ACCOUNT_HISTORY = merged_history(
    ACCOUNTS,
    merge_actions(
        ACCOUNTS,
        ALL_ACCOUNTS,
        sql.current(ACCOUNTS),
        ACCOUNTS.attributes,
        deletes=False,
    ),
)

UNIQUE_TRANSACTIONS = "SELECT DISTINCT * EXCLUDE (batch_date) FROM fact_transactions"

TERMINAL_HOURS = f"""
SELECT terminal, date_trunc('hour', trans_date) AS hour_start, count(*) AS n_rows,
    {sql.REJECT_COUNT} AS n_rejects, {sql.SUCCESS_AMOUNT} AS success_amt
FROM fact_transactions GROUP BY ALL"""

DOCUMENT_ALERTS = f"""{HITS}
SELECT trans_id, trans_date AS event_dt, passport, fio, phone, event_type, batch_date
FROM (FROM rule_1 UNION ALL FROM rule_2)"""

MULTI_CITY_ALERTS = f"""
SELECT trans_id, trans_date AS event_dt, card_num, n_cities FROM {sql.city_counts(_TIMELY)}
WHERE n_cities >= 2"""

PROBING_ALERTS = f"""
SELECT account_num, trans_id, trans_date AS event_dt, amt, first_reject_dt
FROM {sql.probing_matches(sql.with_account(_TIMELY))}"""

REJECT_RETRIES = f"""
SELECT r.trans_id AS reject_id, r.trans_date AS reject_dt, r.card_num, r.terminal, r.amt,
    s.trans_id AS retry_id, s.trans_date AS retry_dt
FROM {_TIMELY} r LEFT JOIN {_TIMELY} s ON s.oper_result = 'SUCCESS'
    AND s.card_num = r.card_num AND s.terminal = r.terminal AND s.amt = r.amt
    AND date_diff('second', r.trans_date, s.trans_date) BETWEEN 0 AND 1199
WHERE r.oper_result = 'REJECT'"""

CARD_BURSTS = f"""
WITH paused AS (
    SELECT *, date_diff('second', lag(trans_date) OVER w, trans_date) > 1200 AS opens
    FROM {_TIMELY} WHERE card_num IS NOT NULL
    WINDOW w AS (PARTITION BY card_num ORDER BY trans_date)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_num ORDER BY trans_date) AS burst
    FROM paused
)
SELECT card_num, min(trans_date) AS first_dt, max(trans_date) AS last_dt, count(*) AS n_rows,
    {sql.REJECT_COUNT} AS n_rejects
FROM numbered GROUP BY card_num, burst HAVING n_rejects >= 3"""

FEED_FIGURES = """
SELECT batch_date, count(*) AS n_rows, count(*) FILTER (trans_date < batch_date) AS n_late,
    count(*) FILTER (trans_date < batch_date - 3) AS n_too_late, min(trans_date) AS oldest
FROM fact_transactions GROUP BY ALL"""
