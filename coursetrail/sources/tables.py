"""Access to the input tables that jobs read."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coursetrail.sources.schemas import (
    GEO_RESPONSE_TABLES,
    SCHEMAS,
    conform_to_schema,
    get_schema_ddl,
)
from coursetrail.storage import files
from coursetrail.storage.daily_table import PARTITION_COLUMN
from coursetrail.storage.layout import create_empty_df


class Tables:
    """Lazily loaded input tables, exposed as attributes such as ``tables.web_logs``.

    ``Tables(web_logs=df, ...)`` wraps DataFrames that already match the declared schemas. A job
    needs only the tables that it reads.
    """

    def __init__(
        self, loader: Callable[[str], DataFrame] | None = None, **dataframes: DataFrame
    ) -> None:
        unknown_tables = sorted(dataframes.keys() - SCHEMAS.keys())
        if unknown_tables:
            raise ValueError(f"Unknown tables: {', '.join(unknown_tables)}")
        self._load = loader
        self._frames = dataframes

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Tables":
        """Open a folder of ``NAME.parquet`` tables known to match the declared schemas."""
        return cls(
            lambda name: spark.read.schema(get_schema_ddl(name)).parquet(
                table_path(folder, name)
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Tables":
        """Load externally produced ``NAME.parquet`` tables, validating and casting their columns.

        The geolocation response tables are optional; without them, no IP address has a location.
        """

        def load_source(name: str) -> DataFrame:
            if name in GEO_RESPONSE_TABLES and not files.exists(
                spark, table_path(folder, name)
            ):
                return create_empty_df(spark, get_schema_ddl(name))
            return load_table(spark, name, table_path(folder, name))

        return cls(load_source)

    def replace(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables replaced."""
        return Tables(self.__getitem__, **overrides)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._load is None:
                raise LookupError(f"The table {name} is needed but was not given")
            self._frames[name] = self._load(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"There is no table called {name}")
        return self[name]


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` within ``folder``."""
    return f"{folder}/{name}.parquet"


def load_table(
    spark: SparkSession, name: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table from self-describing files, failing if a declared column is missing.

    A log partitioned by ``log_date`` keeps that column so that audits can prune partitions. The
    column must be the UTC date of each row's timestamp.
    """
    is_date_partitioned = any(
        child.startswith(f"{PARTITION_COLUMN}=")
        for child in files.children(spark, path)
    )
    extra_columns = (
        {PARTITION_COLUMN: "date"} if is_date_partitioned and name == "web_logs" else {}
    )
    return conform_to_schema(
        spark.read.format(file_format).load(path), name, **extra_columns
    )
