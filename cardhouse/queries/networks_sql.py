"""DuckDB SQL equivalents of the ``networks`` queries."""

from cardhouse.queries.fraud_sql import HITS

_LINKS = """links AS MATERIALIZED (
    SELECT a.client_id AS a, b.client_id AS b
    FROM dim_clients_hist a JOIN dim_clients_hist b USING (passport_num) WHERE passport_num != ''
    UNION
    SELECT a.client_id, b.client_id
    FROM dim_clients_hist a JOIN dim_clients_hist b USING (phone)
    WHERE phone NOT IN ('', '+0 000 000 00 00')
)"""

LINKED_CLIENT_GROUPS = f"""
WITH RECURSIVE {_LINKS},
reached AS (
    SELECT client_id, client_id AS other FROM dim_clients_hist
    UNION
    SELECT client_id, b FROM reached JOIN links ON a = other
)
SELECT client_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL"""

BLACKLIST_DISTANCES = f"""
WITH RECURSIVE {_LINKS},
sizes AS MATERIALIZED ({LINKED_CLIENT_GROUPS}),
walks AS (
    SELECT client_id, 0 AS hops, client_id AS nearest_listed
    FROM dim_clients_hist SEMI JOIN fact_blacklist USING (passport_num)
    UNION
    SELECT b, hops + 1, nearest_listed
    FROM walks JOIN sizes USING (client_id) JOIN links ON a = client_id WHERE hops < group_size
)
SELECT * FROM walks
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY hops, nearest_listed) = 1"""

SHARED_PASSPORTS = """
SELECT passport_num, a.client_id AS client_a, b.client_id AS client_b,
    min(greatest(a.effective_from, b.effective_from)) AS shared_from,
    max(least(a.effective_to, b.effective_to)) AS shared_until
FROM dim_clients_hist a JOIN dim_clients_hist b USING (passport_num)
WHERE a.deleted_flg = 'N' AND b.deleted_flg = 'N' AND a.client_id < b.client_id
    AND greatest(a.effective_from, b.effective_from) <= least(a.effective_to, b.effective_to)
GROUP BY ALL"""

_ITERATION_CTES = ", ".join(f"""risk_{n} AS MATERIALIZED (
        SELECT terminal, avg(score) AS risk
        FROM edges JOIN score_{n - 1} USING (card_num) GROUP BY 1
    ),
    score_{n} AS MATERIALIZED (
        SELECT card_num, (max(prior) + avg(risk)) / 2 AS score
        FROM edges JOIN risk_{n} USING (terminal) GROUP BY 1
    )""" for n in range(1, 11))

TERMINAL_RISK = f"""{HITS},
edges AS MATERIALIZED (
    SELECT DISTINCT card_num, terminal, (card_num IN (SELECT card_num FROM rule_3))::INT AS prior
    FROM facts WHERE oper_result = 'SUCCESS' AND card_num IS NOT NULL AND terminal IS NOT NULL
),
score_0 AS (SELECT DISTINCT card_num, prior AS score FROM edges),
{_ITERATION_CTES}
SELECT terminal, count(*) AS n_cards, count(*) FILTER (prior = 1) AS n_flagged_cards, risk
FROM edges JOIN risk_10 USING (terminal) GROUP BY ALL"""
