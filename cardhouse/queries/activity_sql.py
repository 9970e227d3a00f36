"""DuckDB SQL that exactly reproduces the results of the ``activity`` queries."""

from cardhouse.queries import common_sql as sql
from cardhouse.schemas import ACCOUNTS, CARDS, CLIENTS, TERMINALS

ACCOUNT_HOLDERS = f"""
SELECT client_id, account_num, valid_to, last_name || ' ' || first_name || ' ' || patronymic AS fio,
    passport_num, passport_valid_to, phone
FROM {sql.live(ACCOUNTS)} JOIN {sql.live(CLIENTS)} ON client = client_id"""

_LIVE_CARDS = f"{sql.live(CARDS)} card JOIN ({ACCOUNT_HOLDERS}) USING (account_num)"

CARDHOLDERS = f"""
SELECT card_num, account_num, valid_to, client_id, fio, passport_num, phone FROM {_LIVE_CARDS}"""

CLIENT_PORTFOLIOS = f"""
SELECT client_id, account_num, card_num, count(trans_id) AS n_transactions,
    {sql.SUCCESS_AMOUNT} AS success_amt, max(trans_date) AS last_trans_date
FROM {sql.live(CLIENTS)}
LEFT JOIN {sql.live(ACCOUNTS)} ON client = client_id
LEFT JOIN {sql.live(CARDS)} USING (account_num)
LEFT JOIN fact_transactions USING (card_num)
GROUP BY ALL"""

BLACKLIST_SCREEN = f"""
SELECT client_id, c.passport_num, count(b.passport_num) AS n_entries, min(entry_dt) AS blocked_from
FROM {sql.live(CLIENTS)} c LEFT JOIN fact_blacklist b ON b.passport_num = c.passport_num
GROUP BY ALL"""

EXPIRY_WATCHLIST = f"""
SELECT card_num, client_id, phone, least(valid_to, passport_valid_to) AS expires_on,
    CASE WHEN valid_to IS DISTINCT FROM expires_on THEN 'passport'
        WHEN passport_valid_to IS DISTINCT FROM expires_on THEN 'account' ELSE 'both' END AS cause,
    (
        SELECT max(trans_date) FROM fact_transactions t
        WHERE t.card_num = card.card_num AND oper_result = 'SUCCESS'
    ) AS last_success
FROM {_LIVE_CARDS} WHERE expires_on > DATE '2024-02-28' AND expires_on <= DATE '2024-03-29'"""

OWNERSHIP_TIMELINE = f"""
WITH moments AS (
    SELECT DISTINCT card_num, unnest([
        c.effective_from, a.effective_from, p.effective_from, c.effective_to + to_seconds(1),
        a.effective_to + to_seconds(1), p.effective_to + to_seconds(1)
    ]) AS moment
    FROM dim_cards_hist c
    LEFT JOIN dim_accounts_hist a USING (account_num)
    LEFT JOIN dim_clients_hist p ON p.client_id = a.client
),
turns AS (
    SELECT m.*, card.account_num, person.client_id, person.passport_num,
        [card.account_num, person.client_id, person.passport_num] AS holder
    FROM moments m
    LEFT JOIN {sql.version_as_of(CARDS, "m.card_num", "m.moment")} card ON true
    LEFT JOIN {sql.version_as_of(ACCOUNTS, "card.account_num", "m.moment")} account ON true
    LEFT JOIN {sql.version_as_of(CLIENTS, "account.client", "m.moment")} person ON true
    WHERE moment IS NOT NULL
    QUALIFY holder IS DISTINCT FROM lag(holder) OVER (PARTITION BY m.card_num ORDER BY moment)
)
SELECT card_num, moment AS valid_from,
    lead(moment) OVER (PARTITION BY card_num ORDER BY moment) - to_seconds(1) AS valid_until,
    account_num, client_id, passport_num
FROM turns QUALIFY client_id IS NOT NULL"""

REJECTED_WITHDRAWALS = """
SELECT * FROM fact_transactions WHERE oper_type = 'WITHDRAW' AND oper_result = 'REJECT'"""

ENRICHED_TRANSACTIONS = f"""
SELECT trans_id, trans_date, t.card_num, amt, terminal, card.account_num,
    card.deleted_flg AS card_deleted_flg, client, valid_to, passport_num,
    terminal_type, terminal_city
FROM fact_transactions t
LEFT JOIN {sql.version_as_of(CARDS, "t.card_num", "t.trans_date")} card ON true
LEFT JOIN {sql.version_as_of(ACCOUNTS, "card.account_num", "t.trans_date")} account ON true
LEFT JOIN {sql.version_as_of(CLIENTS, "account.client", "t.trans_date")} person ON true
LEFT JOIN {sql.version_as_of(TERMINALS, "t.terminal", "t.trans_date")} place ON true"""

DAILY_ACCOUNT_TOTALS = f"""
SELECT trans_date::DATE AS day, card.account_num, client, count(*) AS n_transactions,
    {sql.REJECT_COUNT} AS n_rejects, {sql.SUCCESS_AMOUNT} AS success_amt
FROM fact_transactions t
JOIN {sql.version_as_of(CARDS, "t.card_num", "t.trans_date::DATE")} card ON true
LEFT JOIN {sql.version_as_of(ACCOUNTS, "card.account_num", "t.trans_date::DATE")} account ON true
WHERE card.account_num IS NOT NULL GROUP BY ALL"""

CARD_VELOCITY = f"""
SELECT trans_id, trans_date, card_num, band.* FROM fact_transactions t, LATERAL (
    SELECT count(*) AS n_band, count(*) FILTER (o.oper_result = 'REJECT') AS n_rejects,
        sum(o.amt)::DECIMAL(17, 2) AS band_amt,
        max(date_diff('second', o.trans_date, t.trans_date)) AS seconds_back
    FROM fact_transactions o WHERE {sql.in_trailing_window()}
) band
WHERE card_num IS NOT NULL"""

CITY_TURNOVER = f"""
SELECT (3 - grouping(day) - grouping(city) - grouping(oper_type))::INT AS depth,
    day, city, oper_type,
    count(*) AS n_rows, {sql.REJECT_COUNT} AS n_rejects, {sql.SUCCESS_AMOUNT} AS success_amt
FROM (SELECT *, trans_date::DATE AS day FROM {sql.with_terminal_city()})
GROUP BY ROLLUP (day, city, oper_type)"""

DAY_BOUNDS = """
SELECT trans_date::DATE AS day, min(trans_date) AS day_first, max(trans_date) AS day_last
FROM fact_transactions GROUP BY ALL"""

DAILY_WORKING_SETS = f"""
SELECT day, day_first, day_last, trans_id, trans_date, card_num, trans_date < day AS is_lookback
FROM ({DAY_BOUNDS}) JOIN fact_transactions
    ON trans_date BETWEEN day_first - to_seconds(1200) AND day_last"""
