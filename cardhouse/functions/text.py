"""Strict parsers for text fields. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode property White_Space, including no-break spaces.
WHITE_SPACE = "\t\n\v\f\r" + "".join(filter(str.isspace, map(chr, range(0x20, 0x3001))))

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?"
_NUMBER_PATTERN = r"-?[0-9]+([.,][0-9]+)?"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))


def parse_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return F.when(_is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format, dropping fractional seconds."""
    return F.when(
        _is_full_match(text, _TIMESTAMP_PATTERN),
        F.substring_index(text, ".", 1).try_cast("timestamp_ntz"),
    )


def is_number(text: Column) -> Column:
    """Check whether the text is a plain number with an optional decimal comma or point."""
    return _is_full_match(text, _NUMBER_PATTERN)


def parse_amount(text: Column) -> Column:
    """Parse a plain number as ``decimal(7,2)``, rounding half away from zero.

    Returns null if the rounded absolute value is 100000 or more.
    """
    normalized = F.replace(text, F.lit(","), F.lit("."))
    return F.when(is_number(text), normalized.try_cast("decimal(7,2)"))


def full_name() -> Column:
    """Concatenate a client's last name, first name and patronymic; null if any part is null."""
    return F.expr("concat(last_name, ' ', first_name, ' ', patronymic)")
