"""Storage-independent read access to warehouse tables."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardhouse import schemas
from cardhouse.operators.history import History
from cardhouse.operators.skew import Traffic
from cardhouse.schemas import Dimension, TableSpec


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read ``<folder>/<name>.parquet``. Missing columns are derived or filled with nulls."""
    df = spark.read.schema(spec.schema).parquet(f"{folder}/{spec.name}.parquet")
    return with_derived_columns(df, spec).select(spec.columns) if spec.derived else df


def create_empty_df(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Create an empty DataFrame with the schema of ``spec``."""
    null_exprs = (
        f"CAST(NULL AS {dtype.simpleString()}) AS {name}"
        for name, dtype in spec.types.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def with_derived_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the derived columns defined in ``spec``."""
    if not spec.derived:
        return df
    return df.withColumns({name: F.expr(sql) for name, sql in spec.derived.items()})


class Tables:
    """Fact and dimension history tables. Each DataFrame is created on first use and reused."""

    def __init__(self, reader: Callable[[TableSpec], DataFrame]):
        self._read = reader
        self._opened: dict[str, DataFrame] = {}
        self._histories: dict[str, History] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Tables":
        """Create an instance backed by a folder with one ``<name>.parquet`` per table."""
        return cls(partial(read_table, spark, folder))

    def read(self, spec: TableSpec) -> DataFrame:
        """Return the DataFrame for a table spec."""
        if spec.name not in self._opened:
            self._opened[spec.name] = self._read(spec)
        return self._opened[spec.name]

    def history(self, dimension: Dimension) -> History:
        """Return a dimension's history, memoized so its timelines are computed only once."""
        if dimension.name not in self._histories:
            self._histories[dimension.name] = History(
                self.read(dimension.history), dimension.key
            )
        return self._histories[dimension.name]

    @property
    def transactions(self) -> DataFrame:
        return self.read(schemas.TRANSACTIONS)

    @cached_property
    def traffic(self) -> Traffic:
        """Hot keys in the transactions table, memoized so they are sampled only once."""
        return Traffic(self.transactions)

    @property
    def blacklist(self) -> DataFrame:
        return self.read(schemas.BLACKLIST)

    @property
    def clients(self) -> History:
        return self.history(schemas.CLIENTS)

    @property
    def accounts(self) -> History:
        return self.history(schemas.ACCOUNTS)

    @property
    def cards(self) -> History:
        return self.history(schemas.CARDS)

    @property
    def terminals(self) -> History:
        return self.history(schemas.TERMINALS)
