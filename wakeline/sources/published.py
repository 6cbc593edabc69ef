"""Storage for the published aircraft view and its refresh status."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wakeline.functions.clock import format_iso_timestamp, processing_time
from wakeline.schema import INT, LONG, SERVED, TEXT, build_schema
from wakeline.sources.storage import NumberedFolders, exists, create_empty_df

# View refresh interval in seconds.
PULL_INTERVAL = 30

STATUS = build_schema(updated_at=TEXT, count=LONG, pull_interval=INT, error=TEXT)


class PublishedView(NumberedFolders):
    """Stores one directory per refresh, containing ``status`` and, if the refresh succeeded, ``flights``.

    Both are committed in one atomic rename, so readers see the rows, count and timestamp change together.
    After a failure, readers still get the rows of the last successful refresh.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType = SERVED,
        file_format: str = "parquet",
        pull_interval: int = PULL_INTERVAL,
    ):
        super().__init__(spark, path, "refresh")
        self.schema = schema
        self.file_format = file_format
        self.pull_interval = pull_interval

    def publish(
        self,
        view_df: DataFrame,
        refresh_no: int | None = None,
        clock: Column | None = None,
    ) -> int:
        """Replace the rows, count and timestamp, and clear the error. ``clock`` defaults to the current time."""

        def write_refresh(path: str) -> None:
            _write_records(
                view_df.select(*self.schema.names), f"{path}/flights", self.file_format
            )
            updated_at = format_iso_timestamp(
                processing_time() if clock is None else clock
            )
            status_df = self._flights(path).agg(
                *self._status_columns(updated_at, F.count("*"))
            )
            _write_records(status_df, f"{path}/status", "json")

        return self.commit(write_refresh, refresh_no)

    def publish_error(self, message: str, refresh_no: int | None = None) -> int:
        """Record a failed refresh, leaving the rows, count and timestamp unchanged."""
        status_df = self.status(refresh_no).withColumn("error", lit(message))
        return self.commit(
            lambda path: _write_records(status_df, f"{path}/status", "json"), refresh_no
        )

    def status(self, up_to: int | None = None) -> DataFrame:
        """Return the latest refresh's status row: ``updated_at``, ``count``, ``pull_interval`` and ``error``."""
        path = self.newest(up_to)
        if path is None:
            return self.spark.range(1).select(*self._status_columns(lit(None), lit(0)))
        return self.spark.read.schema(STATUS).json(f"{path}/status")

    def rows(self, up_to: int | None = None) -> DataFrame:
        """Return the aircraft rows from the latest successful refresh."""
        for refresh_no in reversed(self.numbers(up_to)):
            if exists(self.spark, f"{self.folder(refresh_no)}/flights"):
                return self._flights(self.folder(refresh_no))
        return create_empty_df(self.spark, self.schema)

    def current(self) -> tuple[DataFrame, DataFrame]:
        """Return the rows and status as of the same refresh, even during a concurrent publish."""
        latest_refresh_no = self.next_number() - 1
        return self.rows(latest_refresh_no), self.status(latest_refresh_no)

    def _flights(self, path: str) -> DataFrame:
        return self.spark.read.load(
            f"{path}/flights", format=self.file_format, schema=self.schema
        )

    def _status_columns(self, updated_at: Column, count: Column) -> list[Column]:
        values = (updated_at, count, lit(self.pull_interval), lit(None))
        return [
            value.cast(field.dataType).alias(field.name)
            for value, field in zip(values, STATUS)
        ]


def _write_records(df: DataFrame, path: str, file_format: str) -> None:
    df.write.format(file_format).option("ignoreNullFields", False).save(path)
