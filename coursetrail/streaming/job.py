"""Base class and source reader for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coursetrail.sources.schemas import get_schema_ddl
from coursetrail.storage.scratch import discarding_intermediates


def read_table_stream(
    spark: SparkSession, table_name: str, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``path`` using the schema of source table ``table_name``."""
    reader = spark.readStream.schema(get_schema_ddl(table_name))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


class StreamJob(ABC):
    """A micro-batch job that stores its tables and checkpoint under ``root``."""

    def __init__(self, root: str) -> None:
        self.root = root

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Select the rows and columns that :meth:`apply` needs from the stream."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one prepared micro-batch to the stored tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result for the data processed so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query: every ``interval`` (e.g. ``"5 minutes"``) or until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.root}/checkpoint").start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with discarding_intermediates(batch_df.sparkSession):
            self.apply(batch_df, batch_id)
