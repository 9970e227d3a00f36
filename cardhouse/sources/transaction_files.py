"""Parse the daily transaction text files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardhouse.functions.text import (
    is_number,
    parse_amount,
    parse_timestamp,
    trim_to_null,
)
from cardhouse.runtime import materialize
from cardhouse.sources.drop import file_location

# Fields in file order. Values are unquoted, and extra trailing fields are ignored.
SEPARATOR = ";"
FIELDS = (
    "trans_id",
    "trans_date",
    "amt",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into typed columns, with a rejection ``reason`` for invalid lines."""
    # Using a generator (inline) prevents Spark from re-parsing the line for every field filter.
    parts = F.split("line", SEPARATOR, len(FIELDS) + 1)
    fields = F.struct(
        F.size(parts).alias("n_fields"),
        *(
            trim_to_null(F.get(parts, index)).alias(name)
            for index, name in enumerate(FIELDS)
        ),
    )
    timestamp = F.col("trans_date")
    amount = F.col("amt")
    reject_reason = (
        F.when(F.col("n_fields") < len(FIELDS), "too_few_fields")
        .when(F.isnull("trans_id"), "no_id")
        .when(timestamp.isNull(), "bad_time")
        .when(F.expr("is_number IS NOT TRUE"), "bad_amount")
        .when(amount.isNull(), "amount_too_large")
    )
    typed_columns = {
        "trans_date": parse_timestamp(timestamp),
        "amt": parse_amount(amount),
        "is_number": is_number(amount),
    }
    return (
        lines.select("*", F.inline(F.array(fields)))
        .withColumns(typed_columns)
        .withColumn("reason", reject_reason)
        .drop("n_fields", "is_number")
    )


def parse_numbered_lines(lines: DataFrame) -> DataFrame:
    """Apply ``parse_lines`` to lines that have a ``line_no``, skipping header rows."""
    return parse_lines(lines.filter("line_no > 1"))


def stage_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines for staging and record their read order.

    Only invalid lines retain their raw text. Write the result before calling ``number_lines``.
    """
    parsed = parse_lines(
        lines.withColumn("read_order", F.monotonically_increasing_id())
    )
    return parsed.withColumn("line", F.expr("IF(reason IS NULL, NULL, line)"))


def number_lines(staged: DataFrame, files: DataFrame) -> DataFrame:
    """Return the staged lines of ``files``, with ``file_path``, ``batch_date`` and ``line_no``.

    The line number is the position within the input split plus the line count of preceding splits,
    which avoids processing a whole file in a single task. The header is line 1.
    """
    split_keys = ["file_uri", "split_start"]
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_uri").orderBy("split_start")
    )
    split_offsets = (
        staged.groupBy(split_keys)
        .agg(F.count("*").alias("n_lines"), F.max("read_order").alias("last_read"))
        .select(
            *split_keys, (cumulative_lines - F.col("last_read")).alias("line_offset")
        )
        .withColumn("location", file_location())
        .join(files.select("location", "file_path", "batch_date"), "location")
    )
    return (
        staged.join(materialize(split_offsets), split_keys)
        .withColumn("line_no", F.expr("read_order + line_offset"))
        .drop(*split_keys, "location", "read_order", "line_offset")
    )
