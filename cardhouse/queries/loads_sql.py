"""DuckDB SQL equivalents of the ``loads`` queries that do not parse workbooks."""

from cardhouse.queries import common_sql as sql
from cardhouse.schemas import SOURCE_DIMENSIONS, TRANSACTION

DROP_FILES = r"""
WITH named AS (
    SELECT file_path, string_split(file_path, '/')[-1] AS name,
        CASE WHEN name GLOB 'transactions_*.txt' THEN 'transactions'
            WHEN name GLOB 'terminals_*.xlsx' THEN 'terminals'
            WHEN name GLOB 'passport_blacklist_*.xlsx' THEN 'passport_blacklist' END AS kind,
        regexp_extract(name[length(kind) + 2:], '^([0-9]{8})\.(txt|xlsx)$', 1) AS stamp
    FROM (SELECT file_path FROM drop_lines UNION SELECT file_path FROM drop_workbooks)
)
SELECT file_path, kind,
    if(stamp[5:] != '0000', try_strptime(stamp, '%d%m%Y')::DATE, NULL) AS batch_date,
    CASE WHEN batch_date IS NOT NULL THEN 'pending' WHEN kind IS NOT NULL THEN 'bad_date'
        WHEN name GLOB '*.blackup' THEN 'archived' ELSE 'ignored' END AS status
FROM named"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]+"
_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?"
)

PARSED_LINES = f"""(
    SELECT *, f[1] AS trans_id, TRY_CAST(f[2][:19] AS TIMESTAMP) AS trans_date, f[4] AS card_num,
        TRY_CAST(replace(f[3], ',', '.') AS DECIMAL(38, 2)) AS cents,
        TRY_CAST(cents AS DECIMAL(7, 2)) AS amt, f[5] AS oper_type, f[6] AS oper_result,
        f[7] AS terminal,
        CASE WHEN len(f) < 7 THEN 'too_few_fields' WHEN trans_id IS NULL THEN 'no_id'
            WHEN (regexp_full_match(f[2], '{_TIMESTAMP_PATTERN}') AND year(trans_date) > 0) IS NOT TRUE
                THEN 'bad_time'
            WHEN regexp_full_match(f[3], '-?[0-9]+([.,][0-9]+)?') IS NOT TRUE THEN 'bad_amount'
            WHEN amt IS NULL THEN 'amount_too_large' END AS reason
    FROM (
        SELECT *, [
            nullif(regexp_replace(part, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'), '')
            FOR part IN string_split(line, ';')
        ] AS f
        FROM drop_lines JOIN ({DROP_FILES}) USING (file_path)
        WHERE kind = 'transactions' AND status = 'pending' AND line_no > 1
    )
)"""

LOAD_TRANSACTIONS = (
    f"SELECT {', '.join(TRANSACTION)} FROM {PARSED_LINES} WHERE reason IS NULL"
)

QUARANTINE_LINES = f"""
SELECT file_path, line_no, line, reason FROM {PARSED_LINES} WHERE reason IS NOT NULL"""

UPSERT_TRANSACTIONS = f"""
SELECT * FROM (FROM fact_transactions UNION ALL {LOAD_TRANSACTIONS})
QUALIFY row_number() OVER (
    PARTITION BY trans_id, card_num ORDER BY {sql.order_by_desc(["batch_date", *TRANSACTION])}
) = 1"""

EXTRACT_CHANGES = sql.union_all(
    f"""SELECT '{dimension.name}' AS table_name, {dimension.key} AS record_key,
        [{", ".join(f"{name}::VARCHAR" for name in dimension.attributes)}] AS attributes, update_dt
    FROM {sql.changes(dimension)}""" for dimension in SOURCE_DIMENSIONS
)

EXTRACT_KEYS = sql.union_all(
    f"SELECT '{dimension.name}' AS table_name, {dimension.key} AS record_key FROM {sql.source(dimension)}"
    for dimension in SOURCE_DIMENSIONS
)
