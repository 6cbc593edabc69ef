"""Reader for raw JSON snapshots landed by a poller, one response per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, unix_micros, xxhash64

from wakeline.functions.clock import from_epoch_micros
from wakeline.schema import HTTP_OK
from wakeline.sources.storage import build_bounded_stream_reader


def read_landed_snapshots(
    spark: SparkSession, path: str, streaming: bool = False
) -> DataFrame:
    """Read each file as a snapshot, using its parent directory as the feed and its modification time as fetch time."""
    reader = build_bounded_stream_reader(spark) if streaming else spark.read
    file_path = col("_metadata.file_path")
    return reader.text(path, wholetext=True, recursiveFileLookup=True).select(
        xxhash64(file_path).alias("snapshot_id"),
        xxhash64(regexp_replace(file_path, "[^/]*$", "")).alias("feed_id"),
        from_epoch_micros(unix_micros("_metadata.file_modification_time")).alias(
            "fetched_at"
        ),
        lit(HTTP_OK).alias("http_status"),
        col("value").alias("body"),
    )
