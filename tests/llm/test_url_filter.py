import random
import re

import pytest

from cardhouse.llm import queries, url_filter
from cardhouse.llm.queries_sql import URL_VERDICTS
from cardhouse.llm.url_filter import RULE_SCHEMA, apply_url_rules
from cardhouse.operators.joins import MAX_BROADCAST_ROWS
from tests.llm.support import to_sorted_rows, uses_python_udf, with_conflicting_columns
from tests.support import assert_matches_sql

PAGES_SCHEMA = "page_id long, url string"
RULES = [
    ("||org/", "allow", 1),
    ("||example.org/es/", "block", 1),
    ("||example.org/en/1", "block", 1),
    ("||example.org/en/1", "allow", 1),
    ("^bets^", "block", None),
    ("^bets^", "block", None),
    ("||a.*/en/", "block", 0),
    ("ampl", "allow", 0),
    (".html|", "block", 2),
    ("(x)+[", "block", 3),
    (None, "block", 9),
    ("*", None, 9),
]


def split(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def matches_pattern(pattern, host, path):
    wildcard_regexes = {"*": ".*", "^": r"(?:[^A-Za-z0-9]|\A|\Z)"}
    body = "".join(wildcard_regexes.get(c, re.escape(c)) for c in pattern.strip("|"))
    regex = re.compile(body + r"\Z" * pattern.endswith("|"), re.DOTALL)
    target = host + path
    label_offsets = [0, *(i + 1 for i, c in enumerate(host) if c == ".")]
    starts = label_offsets if pattern.startswith("||") else range(len(target) + 1)
    return any(regex.match(target, start) for start in starts)


def compute_expected_verdict(page_id, url):
    host, path = split(url)
    matching_rules = [
        (rank or 0, len(p), v, p)
        for p, v, rank in RULES
        if p and v and matches_pattern(p, host, path)
    ]
    priority, _, verdict, pattern = max(
        matching_rules, default=(None, 0, "allow", None)
    )
    return page_id, host, path, verdict, pattern, priority


@pytest.mark.parametrize("broadcast_rows", [1_000, 0])
def test_indexed_lookup_matches_brute_force(spark, configure, broadcast_rows):
    configure(MAX_BROADCAST_ROWS, broadcast_rows)
    hosts = [
        "example.org",
        "A.Example.ORG",
        "notexample.org",
        "org",
        "xorg",
        "example.org:80",
        "",
    ]
    hosts += ["free-bets.net", "alphabets.net", "bets", "É.org", "a.b\n.org"]
    paths = [
        "",
        "/",
        "/es",
        "/es/x",
        "/ES/",
        "/en/12.html",
        "/x.org/es/",
        "/(x)+[",
        "/a" * 9999,
    ]
    rng, suffixes = random.Random(0), ["", "?u=a://org/", "#/es/"]
    urls = [
        f"http://{host}{path}{rng.choice(suffixes)}" for host in hosts for path in paths
    ]
    pages = list(enumerate([*urls, None, "", "example.org/es/", "://"]))
    pages += [pages[3], (3, "http://bets/"), (None, "http://org/"), (None, None)]
    verdicts_df = apply_url_rules(
        with_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA)),
        with_conflicting_columns(spark.createDataFrame(RULES, RULE_SCHEMA)),
    )
    assert to_sorted_rows(verdicts_df) == to_sorted_rows(
        compute_expected_verdict(*page) for page in pages
    )


def test_indexes_rules_by_rarest_complete_token(spark):
    rules_df = url_filter._compile_rules(
        spark.createDataFrame([RULES[2], RULES[7]], RULE_SCHEMA)
    )
    url_tokens = [""] * 9 + ["org"] * 5 + ["example"] * 2 + ["en"] * 3
    index_df = url_filter._index_by_rarest_token(
        rules_df, spark.createDataFrame(zip(url_tokens), "token string")
    )
    assert to_sorted_rows(index_df.select("pattern", "token")) == [
        ("ampl", ""),
        (RULES[2][0], "example"),
    ]


def test_empty_tables(spark):
    pages_df = spark.createDataFrame([(1, "http://a/")], PAGES_SCHEMA)
    rules_df = spark.createDataFrame(RULES, RULE_SCHEMA)
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    assert (
        apply_url_rules(pages_df, rules_df.limit(0), default="block").first().verdict
        == "block"
    )


def test_query_matches_sql_without_python_udfs(spark, medium_dir):
    verdicts_df = queries.url_verdicts(spark, medium_dir)
    assert assert_matches_sql(verdicts_df, URL_VERDICTS, medium_dir) > 0
    assert not uses_python_udf(verdicts_df)
