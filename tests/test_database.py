"""Tests for JDBC extraction, using Spark's embedded Derby database so no server is needed."""

from uuid import uuid4

import pytest

from cardhouse.schemas import CARDS, MIN_TIMESTAMP
from cardhouse.sources.database import JdbcSource
from tests.support import parse_time, to_multiset

WATERMARK = parse_time("02-01 12:00")


@pytest.fixture
def url():
    return f"jdbc:derby:memory:test{uuid4().hex}"


@pytest.fixture
def execute(spark, url):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    statement = connection.createStatement()
    statement.execute("""CREATE TABLE info.cards (
        card_num CHAR(20) PRIMARY KEY, create_dt TIMESTAMP, account CHAR(20), update_dt TIMESTAMP
    )""")
    yield statement.execute
    connection.close()


def test_extracts_changes_since_watermark(spark, url, execute):
    execute("""INSERT INTO info.cards (card_num, account, update_dt) VALUES
        ('never', NULL, NULL), ('before', 'a', '2024-02-01 11:59:59'),
        ('at', 'a', '2024-02-01 12:00:00'), ('after', 'a', '2024-02-01 12:00:00.5')
    """)
    changes_df = JdbcSource(spark, url, partitions=2).changes(CARDS, WATERMARK)
    assert to_multiset(changes_df) == to_multiset(
        [("never", None, MIN_TIMESTAMP), ("after", "a", WATERMARK)]
    )
    assert (
        changes_df.schema.simpleString() == CARDS.staged_changes.schema.simpleString()
    )


def test_range_partitions_are_balanced_and_cover_keys_inserted_later(
    spark, url, execute
):
    keys = [f"o'{i:03}" for i in range(100)]
    values = ", ".join(f"('o''{i:03}')" for i in reversed(range(100)))
    execute(f"INSERT INTO info.cards (card_num) VALUES {values}")
    snapshot_df = JdbcSource(spark, url, partitions=4).keys(CARDS)
    execute("INSERT INTO info.cards (card_num) VALUES ('a'), ('z')")

    assert to_multiset(snapshot_df) == to_multiset([key] for key in ["a", *keys, "z"])
    partition_sizes = to_multiset(
        snapshot_df.selectExpr("spark_partition_id()")
    ).values()
    assert len(partition_sizes) == 4 and max(partition_sizes) < 30


def test_concurrent_update_is_deferred_to_next_extract(spark, url, execute):
    execute("""INSERT INTO info.cards (card_num, account, update_dt) VALUES
        ('calm', 'a', '2024-02-02 00:00:00'), ('busy', 'a', '2024-02-02 00:00:00')
    """)
    first_extract_df = JdbcSource(spark, url).changes(CARDS, WATERMARK)
    execute(
        "UPDATE info.cards SET update_dt = CURRENT_TIMESTAMP WHERE card_num = 'busy'"
    )

    assert to_multiset(first_extract_df) == to_multiset(
        [("calm", "a", parse_time("02-02"))]
    )
    second_extract_df = JdbcSource(spark, url, commit_seconds=0).changes(
        CARDS, parse_time("02-02")
    )
    assert [row.card_num for row in second_extract_df.collect()] == ["busy"]


def test_late_commit_tied_with_latest_timestamp_is_not_skipped(spark, url, execute):
    execute("""INSERT INTO info.cards (card_num, update_dt) VALUES
        ('settled', '2024-02-02 00:00:00'),
        ('newest', TIMESTAMP(CURRENT_DATE, CURRENT_TIME))
    """)
    first_extract = JdbcSource(spark, url).changes(CARDS, WATERMARK).collect()
    execute("""INSERT INTO info.cards (card_num, update_dt)
        SELECT 'tied', MAX(update_dt) FROM info.cards
    """)
    next_watermark = max(row.update_dt for row in first_extract)
    second_extract = (
        JdbcSource(spark, url, commit_seconds=0)
        .changes(CARDS, next_watermark)
        .collect()
    )
    assert sorted(row.card_num for row in first_extract + second_extract) == [
        "newest",
        "settled",
        "tied",
    ]


def test_empty_table_returns_no_changes(spark, url, execute):
    assert JdbcSource(spark, url).changes(CARDS, WATERMARK).isEmpty()
