"""Cache dimension histories and their computed timelines across nightly reports."""

from collections.abc import Iterable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame

from cardhouse.operators.history import History
from cardhouse.operators.periods import Periods
from cardhouse.runtime import scratch_kept_by
from cardhouse.schemas import DIMENSIONS, Dimension
from cardhouse.sources.tables import Tables


class HistoryCache:
    """Caches histories and their timelines until they are released.

    A cached history reads the files it was opened with, so it must be released after its table
    changes and before the warehouse is cleaned up.
    """

    def __init__(self) -> None:
        self._histories: dict[str, _CachedHistory] = {}

    def among(self, tables: Tables) -> Tables:
        """Wrap ``tables`` to serve histories from this cache, adding them on a cache miss."""
        return _TablesWithHistoryCache(tables, self._histories)

    def release(self, dimensions: Iterable[Dimension] = DIMENSIONS) -> None:
        """Evict these dimensions' histories and free the scratch space used by their timelines."""
        for dimension in dimensions:
            if history := self._histories.pop(dimension.name, None):
                history.scratch.close()


class _CachedHistory(History):
    """A history whose materialized timelines outlive the step that first requests them."""

    def __init__(self, rows: DataFrame, key: str):
        super().__init__(rows, key)
        self.scratch = ExitStack()

    def timeline(self, *columns: str | Column, **options: bool) -> Periods:
        with scratch_kept_by(self.scratch):
            return super().timeline(*columns, **options)

    def store_timeline(self, deleted: bool = True) -> None:
        with scratch_kept_by(self.scratch):
            super().store_timeline(deleted)


class _TablesWithHistoryCache(Tables):
    def __init__(self, tables: Tables, kept: dict[str, _CachedHistory]):
        super().__init__(tables.read)
        self._tables = tables
        self._kept = kept

    def history(self, dimension: Dimension) -> History:
        if dimension.name not in self._kept:
            source_history = self._tables.history(dimension)
            self._kept[dimension.name] = _CachedHistory(
                source_history.rows, source_history.key
            )
        return self._kept[dimension.name]
