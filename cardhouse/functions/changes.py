"""Null-safe change detection between a row and its previous state."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_changed(prev_struct: str, columns: Sequence[str]) -> Column:
    """Check whether any column differs from the field of the same name in ``prev_struct``."""
    return F.expr(
        " OR ".join(f"NOT (`{name}` <=> {prev_struct}.`{name}`)" for name in columns)
    )


def explode_column_changes(prev_struct: str, columns: Sequence[str]) -> Column:
    """Generate a row of ``column_name``, ``old_value`` and ``new_value`` per changed column."""
    change_structs = ", ".join(
        f"struct('{name}' AS column_name, CAST({prev_struct}.`{name}` AS STRING) AS old_value, "
        f"CAST(`{name}` AS STRING) AS new_value)"
        for name in columns
    )
    return F.expr(
        f"inline(filter(array({change_structs}), p -> NOT (p.old_value <=> p.new_value)))"
    )
