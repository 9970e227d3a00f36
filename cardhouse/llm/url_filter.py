"""Allow or block URLs by pattern rules, using only Spark SQL.

Testing every rule against every URL would require a cross join. Instead, each rule is indexed by
one literal token that any matching URL must contain, choosing the token found in the fewest URLs.
Joining on a URL's tokens then yields a few candidate rules, and only their regexes are evaluated.

A pattern is matched against the concatenated host and path, and is literal except for:

======  ====================================================================
``||``  at the start: anchors to the start of the host or one of its labels
``|``   at the end: anchors to the end of the path
``*``   any sequence of characters
``^``   any character but an ASCII letter or digit, or the start or end
======  ====================================================================
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardhouse.llm.row_keys import ROW_KEY, row_key_columns
from cardhouse.operators.joins import is_broadcastable, lookup_join, salted_join
from cardhouse.runtime import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "pattern string, verdict string, priority int"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Added to every URL. Serves as the index key for rules that contain no complete token.
_WILDCARD_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return one row per page: ``page_id``, ``host``, ``path``, ``verdict`` and the applied rule.

    The host follows the first ``://`` and has its ASCII letters lowercased. The path keeps its case
    and ends before ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Duplicate
    pages and pages with null IDs are evaluated like any others.

    Matching rules are ranked by highest ``priority``, then longest ``pattern``, then ``block`` over
    ``allow``. If none matches, ``pattern`` and ``priority`` are null and the verdict is ``default``.

    Args:
        pages: DataFrame with ``page_id`` and ``url`` columns.
        rules: DataFrame with schema ``RULE_SCHEMA``. Rules with a null pattern or verdict are
            ignored; a null priority defaults to 0.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls = pages.select(
        "page_id",
        F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias("host"),
        path.alias("path"),
        *row_key_columns("page_id", "url"),
    )
    targets = urls.select(*ROW_KEY, F.concat("host", "path").alias("target"))
    url_tokens = targets.withColumn(
        "token", _explode_tokens(F.col("target"), "[A-Za-z0-9]+")
    )
    rule_index = materialize(_index_by_rarest_token(_compile_rules(rules), url_tokens))
    precedence = F.struct("priority", F.length("pattern"), "verdict", "pattern")
    best_matches = (
        lookup_join(url_tokens, rule_index, ["token"], by=ROW_KEY)
        .filter(F.regexp_like("target", F.col("regex")))
        .groupBy(*ROW_KEY)
        .agg(F.max(precedence).alias("rule"))
    )
    return urls.join(best_matches, ROW_KEY, "left").select(
        "page_id",
        "host",
        "path",
        F.coalesce("rule.verdict", F.lit(default)).alias("verdict"),
        "rule.pattern",
        "rule.priority",
    )


def _explode_tokens(text: Column, token_pattern: str) -> Column:
    tokens = F.regexp_extract_all(text, F.lit(token_pattern), 0)
    return F.explode(F.array_union(tokens, F.array(F.lit(_WILDCARD_TOKEN))))


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule to a ``regex``, returning one row per candidate index ``token``."""
    pattern = F.col("pattern")
    has_host_anchor = pattern.startswith("||")
    has_end_anchor = pattern.endswith("|")
    body = F.regexp_replace(pattern, r"\A\|\||\|\z", "")
    regex = F.regexp_replace(body, r"[\\.\[\]{}()+?$|]", r"\\$0")
    regex = F.replace(regex, F.lit("^"), F.lit(r"(?:[^A-Za-z0-9]|\A|\z)"))
    regex = F.concat(
        F.when(has_host_anchor, r"(?s)\A(?:[^/]*\.)?").otherwise("(?s)"),
        F.replace(regex, F.lit("*"), F.lit(".*")),
        F.when(has_end_anchor, r"\z").otherwise(""),
    )
    # Skip tokens next to a wildcard or unanchored end, as they may match only part of a URL token.
    prefix, suffix = (
        F.when(anchored, "^").otherwise("*")
        for anchored in (has_host_anchor, has_end_anchor)
    )
    padded_pattern = F.concat(prefix, body, suffix)
    return rules.dropna(subset=["pattern", "verdict"]).select(
        "pattern",
        "verdict",
        F.coalesce("priority", F.lit(0)).alias("priority"),
        regex.alias("regex"),
        _explode_tokens(padded_pattern, r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)").alias(
            "token"
        ),
    )


def _index_by_rarest_token(rule_tokens: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Select each rule's least frequent token across URLs, preferring the longest on ties."""
    candidate_tokens = materialize(rule_tokens.select("token").distinct())
    if is_broadcastable(candidate_tokens):
        url_tokens = url_tokens.join(
            F.broadcast(candidate_tokens), "token", "left_semi"
        )
    frequencies = url_tokens.groupBy("token").count()
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        salted_join(rule_tokens, frequencies, ["token"], by=["pattern"], how="left")
        .groupBy("pattern", "verdict", "priority", "regex")
        .agg(F.min_by("token", sort_key).alias("token"))
    )
