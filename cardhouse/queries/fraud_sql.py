"""DuckDB SQL equivalents of the ``fraud`` queries."""

from cardhouse.queries import common_sql as sql
from cardhouse.schemas import ACCOUNTS, CARDS, CLIENTS

_REPORT = "trans_id, trans_date AS event_dt, passport, fio, phone, event_type"
_IDENTITY = """person.passport_num AS passport,
    person.last_name || ' ' || person.first_name || ' ' || person.patronymic AS fio, person.phone"""
_ANY_CARD = sql.version_as_of(CARDS, "t.card_num", "t.trans_date", backdate=True)
_ISSUED_CARD = sql.version_as_of(CARDS, "t.card_num", "t.trans_date", deleted=False)
_HOLDER = f"""
    {sql.version_as_of(ACCOUNTS, "card.account_num", "t.trans_date", backdate=True)} account,
    {sql.version_as_of(CLIENTS, "account.client", "t.trans_date", backdate=True)} person"""


def _hit_columns(rule: int) -> str:
    return f"""t.fact_id, t.trans_id, t.trans_date, t.card_num, t.batch_date, {_IDENTITY},
        '{rule}' AS event_type"""


HITS = f"""
WITH facts AS MATERIALIZED (SELECT *, row_number() OVER () AS fact_id FROM fact_transactions),
rule_1 AS (
    SELECT {_hit_columns(1)}
    FROM facts t, {_ANY_CARD} card, {_HOLDER}
    WHERE t.oper_result = 'SUCCESS' AND (
        person.passport_valid_to <= t.trans_date::DATE OR EXISTS (
            FROM fact_blacklist b
            WHERE b.passport_num = person.passport_num AND b.entry_dt <= t.trans_date::DATE
        )
    )
),
rule_2 AS (
    SELECT {_hit_columns(2)} FROM facts t, {_ISSUED_CARD} card, {_HOLDER}
    WHERE t.oper_result = 'SUCCESS'
        AND least(account.valid_to, person.passport_valid_to) <= t.trans_date::DATE
),
rule_3 AS (
    SELECT {_hit_columns(3)} FROM {sql.city_counts("facts")} t, {_ISSUED_CARD} card, {_HOLDER}
    WHERE t.n_cities >= 2
),
rule_4 AS (
    SELECT {_hit_columns(4)} FROM {sql.probing_matches(sql.with_account("facts"))} t
    LEFT JOIN {sql.version_as_of(ACCOUNTS, "t.account_num", "t.trans_date")} account ON true
    LEFT JOIN {sql.version_as_of(CLIENTS, "account.client", "t.trans_date")} person ON true
),
hits AS ({sql.union_all(f"FROM rule_{rule}" for rule in (1, 2, 3, 4))})
"""

BAD_PASSPORT = f"{HITS} SELECT {_REPORT} FROM rule_1"
EXPIRED_ACCOUNT = f"{HITS} SELECT {_REPORT} FROM rule_2"
MULTI_CITY = f"{HITS} SELECT {_REPORT} FROM rule_3"
AMOUNT_PROBING = f"{HITS} SELECT {_REPORT} FROM rule_4"

REPORT_BACKFILL = f"""{HITS}
SELECT {_REPORT}, if(event_type <= '2', batch_date, trans_date::DATE)::TIMESTAMP AS report_dt
FROM hits"""

NIGHTLY_REPORT = (
    f"SELECT * FROM ({REPORT_BACKFILL}) WHERE report_dt = TIMESTAMP '2024-02-28'"
)

_EVERY_OWNER = f"""(
    SELECT card.card_num, card.effective_from AS held_from, card.effective_to AS held_until,
        account.valid_to, person.passport_valid_to, {_IDENTITY}
    FROM dim_cards_hist card
    JOIN dim_accounts_hist account USING (account_num)
    JOIN dim_clients_hist person ON person.client_id = account.client
    WHERE 'Y' NOT IN (card.deleted_flg, account.deleted_flg)
)"""
_SUCCESSES_BY_ENTRY = f"""
    (FROM fact_transactions WHERE oper_result = 'SUCCESS')
    JOIN {_EVERY_OWNER} USING (card_num)
    LEFT JOIN fact_blacklist ON passport_num = passport"""

LEGACY_BAD_PASSPORT = f"""
SELECT {_REPORT} FROM (SELECT *, '1' AS event_type FROM {_SUCCESSES_BY_ENTRY})
WHERE least(entry_dt, passport_valid_to) <= trans_date::DATE"""

LEGACY_EXPIRED_ACCOUNT = f"""
SELECT {_REPORT} FROM (SELECT *, '2' AS event_type FROM {_SUCCESSES_BY_ENTRY})
WHERE trans_date BETWEEN held_from AND held_until
    AND least(valid_to, passport_valid_to) <= trans_date::DATE"""

LEGACY_MULTI_CITY = f"""
WITH successes AS (FROM fact_transactions WHERE oper_result = 'SUCCESS'),
sightings AS (
    SELECT card_num, trans_date, terminal_city FROM successes, dim_terminals_hist
    WHERE terminal = terminal_id AND deleted_flg = 'N'
        AND trans_date BETWEEN effective_from AND effective_to
),
alerts AS (
    SELECT t.trans_id, t.trans_date::DATE::TIMESTAMP AS report_dt, '3' AS event_type
    FROM successes t JOIN sightings o ON {sql.in_trailing_window()}
    GROUP BY ALL HAVING min(o.terminal_city) < max(o.terminal_city)
)
SELECT {_REPORT}, report_dt
FROM alerts JOIN fact_transactions USING (trans_id) JOIN {_EVERY_OWNER} USING (card_num)
WHERE trans_date BETWEEN held_from AND held_until"""

LEGACY_AMOUNT_PROBING = f"""
WITH days AS (
    SELECT trans_date::DATE::TIMESTAMP AS report_dt, min(trans_date) AS day_first,
        max(trans_date) AS day_last
    FROM fact_transactions GROUP BY ALL
),
attempts AS (
    SELECT t.*, report_dt, account_num, '4' AS event_type
    FROM fact_transactions t
    JOIN days ON trans_date BETWEEN day_first - to_seconds(1200) AND day_last
    JOIN dim_cards_hist USING (card_num)
    WHERE report_dt BETWEEN effective_from AND effective_to
),
holders AS (
    SELECT report_dt, account_num, {_IDENTITY}
    FROM days
    JOIN dim_accounts_hist account
        ON report_dt BETWEEN account.effective_from AND account.effective_to
    JOIN dim_clients_hist person ON person.client_id = account.client
        AND report_dt BETWEEN person.effective_from AND person.effective_to
)
SELECT {_REPORT}, report_dt FROM {sql.probing_matches("attempts", "report_dt, account_num")}
LEFT JOIN holders USING (report_dt, account_num)"""

_LEGACY_HITS = sql.union_all(
    f"SELECT event_type, trans_id FROM ({rule_sql})"
    for rule_sql in (
        LEGACY_BAD_PASSPORT,
        LEGACY_EXPIRED_ACCOUNT,
        LEGACY_MULTI_CITY,
        LEGACY_AMOUNT_PROBING,
    )
)

REPORT_PARITY = f"""{HITS}
SELECT event_type, trans_id, coalesce(a.n, 0) AS n_as_of, coalesce(b.n, 0) AS n_reference,
    CASE WHEN b.n IS NULL THEN 'only_as_of' WHEN a.n IS NULL THEN 'only_reference' ELSE 'count' END
        AS difference
FROM (SELECT event_type, trans_id, count(*) AS n FROM hits GROUP BY ALL) a
FULL JOIN (SELECT *, count(*) AS n FROM ({_LEGACY_HITS}) GROUP BY ALL) b
    USING (event_type, trans_id)
WHERE a.n IS DISTINCT FROM b.n"""

DAILY_SUMMARY = f"""{HITS},
calendar AS (
    SELECT trans_date::DATE AS day, count(*) FILTER (oper_result = 'SUCCESS') AS n_success,
        unnest(['1', '2', '3', '4']) AS event_type
    FROM facts GROUP BY 1
),
dated AS (
    SELECT *, trans_date::DATE AS day,
        min(trans_date::DATE) OVER (PARTITION BY event_type, passport) AS first_day
    FROM hits
)
SELECT day, event_type, count(fact_id) AS n_hits, count(DISTINCT passport) AS n_passports,
    count(DISTINCT passport) FILTER (day = first_day) AS n_first_time,
    count(fact_id) / nullif(n_success, 0) AS hit_rate
FROM calendar LEFT JOIN dated USING (day, event_type) GROUP BY day, event_type, n_success"""

CASES = f"""{HITS},
openings AS (
    SELECT DISTINCT passport, trans_date AS opened_at FROM hits t
    WHERE NOT EXISTS (
        FROM hits o WHERE o.passport = t.passport
            AND o.trans_date < t.trans_date AND o.trans_date >= t.trans_date - INTERVAL 24 HOUR
    )
)
SELECT t.passport, opened_at, max(trans_date) AS last_hit_at, count(*) AS n_hits,
    count(DISTINCT trans_id) AS n_transactions, list_sort(list(DISTINCT event_type)) AS event_types
FROM hits t ASOF JOIN openings o ON t.passport = o.passport AND t.trans_date >= o.opened_at
GROUP BY ALL"""

TOP_TERMINALS = f"""{HITS},
totals AS (
    SELECT city, terminal, count(reported) AS n_reported,
        (sum(amt) FILTER (reported))::DECIMAL(17, 2) AS reported_amt,
        count(*) FILTER (oper_result = 'SUCCESS') AS n_success
    FROM {sql.with_terminal_city("facts")}
    LEFT JOIN (SELECT DISTINCT fact_id, true AS reported FROM hits) USING (fact_id)
    WHERE city IS NOT NULL GROUP BY ALL
)
SELECT city,
    (row_number() OVER (PARTITION BY city ORDER BY n_reported DESC, terminal))::INT AS position,
    terminal, n_reported, reported_amt, n_success
FROM totals WHERE n_reported > 0 QUALIFY position <= 10"""

CITY_CHANGES = f"""
WITH {sql.successes_with_city_cte()},
sightings AS (
    SELECT t.*, o.city AS seen_in, min(date_diff('second', o.trans_date, t.trans_date)) AS move_span
    FROM s t JOIN s o ON {sql.in_trailing_window()} WHERE o.city IS NOT NULL GROUP BY ALL
)
SELECT trans_id, trans_date, card_num, city, move_span FROM sightings
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY move_span) = 2"""

CITY_COUNTS = f"""
SELECT trans_id, trans_date, card_num, city, n_cities, n_cities >= 2 AS city_changed
FROM {sql.city_counts()}"""

WINDOW_SWEEP = f"""
WITH {sql.successes_with_city_cte()},
trials AS (SELECT *, unnest([300, 900, 1800, 3600, 7200, 21600]) AS window_seconds FROM s),
judged AS (
    SELECT t.*, count(DISTINCT o.city) >= 2 AS is_hit
    FROM trials t JOIN s o ON {sql.in_trailing_window("t.window_seconds")} GROUP BY ALL
)
SELECT window_seconds, trans_date::DATE AS day, count(*) FILTER (is_hit) AS n_hits,
    count(DISTINCT card_num) FILTER (is_hit) AS n_cards
FROM judged GROUP BY ALL"""

CITY_EVIDENCE = f"""
WITH {sql.successes_with_city_cte()}
SELECT t.trans_id, t.trans_date, t.card_num, t.city, o.trans_id AS other_trans_id,
    o.city AS other_city, date_diff('second', o.trans_date, t.trans_date) AS seconds_apart
FROM s t JOIN s o ON {sql.in_trailing_window()} AND o.city != t.city
QUALIFY row_number() OVER (
    PARTITION BY t.row_id ORDER BY o.trans_date DESC, o.trans_id DESC, o.city DESC
) = 1"""

LATE_ARRIVAL_HITS = f"""
SELECT trans_id, trans_date, card_num, batch_date,
    if(batch_date > trans_date::DATE, 'row_late', 'evidence_late') AS reason
FROM {sql.city_counts()} WHERE n_cities >= 2 AND (batch_date > trans_date::DATE OR n_known < 2)"""

PREVIOUS_ATTEMPTS = f"""
WITH a AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY account_num ORDER BY {sql.ATTEMPT_ORDER}) AS n
    FROM {sql.with_account()}
)
SELECT a.account_num, a.trans_id, a.trans_date, a.oper_result, a.amt,
    b.oper_result AS prev_r_1, b.amt AS prev_a_1, c.oper_result AS prev_r_2, c.amt AS prev_a_2,
    d.oper_result AS prev_r_3, d.amt AS prev_a_3, d.trans_date AS prev_date_3
FROM a
LEFT JOIN a b ON b.account_num = a.account_num AND b.n = a.n - 1
LEFT JOIN a c ON c.account_num = a.account_num AND c.n = a.n - 2
LEFT JOIN a d ON d.account_num = a.account_num AND d.n = a.n - 3"""

PROBING_RUNS = f"""
WITH RECURSIVE a AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY account_num ORDER BY {sql.ATTEMPT_ORDER}) AS n
    FROM {sql.with_account()}
),
follows AS MATERIALIZED (
    SELECT b.* FROM a JOIN a b ON b.account_num = a.account_num AND b.n = a.n + 1
    WHERE a.oper_result = 'REJECT' AND b.amt < a.amt
        AND date_diff('second', a.trans_date, b.trans_date) < 1200
),
runs AS (
    SELECT account_num, n AS start, trans_date AS first_dt, amt AS first_amt, n, trans_date, amt
    FROM a ANTI JOIN follows USING (account_num, n) WHERE oper_result = 'REJECT'
    UNION ALL
    SELECT r.account_num, start, first_dt, first_amt, f.n, f.trans_date, f.amt
    FROM runs r JOIN follows f ON f.account_num = r.account_num AND f.n = r.n + 1
    WHERE f.oper_result = 'REJECT'
)
SELECT r.account_num, first_dt, r.trans_date AS last_dt, r.n - start + 1 AS n_rejects, first_amt,
    r.amt AS last_amt, f.oper_result IS NOT DISTINCT FROM 'SUCCESS' AS paid_out
FROM runs r LEFT JOIN follows f ON f.account_num = r.account_num AND f.n = r.n + 1
WHERE n_rejects >= 3 AND f.oper_result IS DISTINCT FROM 'REJECT'"""

RULE_SCORECARD = f"""{HITS},
ids AS (
    SELECT trans_id,
        (SELECT verdict FROM fraud_labels l WHERE l.trans_id = t.trans_id
         ORDER BY label_id DESC LIMIT 1) AS verdict,
        (SELECT coalesce(list(DISTINCT event_type), []) FROM hits h
         WHERE h.trans_id = t.trans_id) AS rules
    FROM (SELECT DISTINCT trans_id FROM fact_transactions) t
),
judged AS (
    SELECT *, if(event_type = 'any', len(rules) > 0, list_contains(rules, event_type)) AS flagged
    FROM unnest(['1', '2', '3', '4', 'any']) AS lines(event_type) LEFT JOIN ids ON true
)
SELECT event_type, count(*) FILTER (flagged) AS n_flagged,
    count(*) FILTER (flagged AND verdict = 'FRAUD') AS n_confirmed,
    count(*) FILTER (flagged AND verdict = 'GENUINE') AS n_cleared,
    count(*) FILTER (flagged AND verdict = 'FRAUD' AND len(rules) = 1) AS n_sole,
    count(*) FILTER (NOT flagged AND verdict = 'FRAUD') AS n_missed,
    n_confirmed / nullif(n_confirmed + n_cleared, 0) AS confirmed_share,
    n_confirmed / nullif(n_confirmed + n_missed, 0) AS recall
FROM judged GROUP BY event_type"""
