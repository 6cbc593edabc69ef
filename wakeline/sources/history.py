"""The history table: an append-only table of state reports, partitioned by country.

Batch jobs and a single stream may write to the same history, but not concurrently. Compaction publishes
``version=<n>`` subdirectories, after which readers and writers use the latest version. Every ``history`` argument
accepts either a directory path or a catalog table name.
"""

import re
import threading
import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wakeline.schema import HISTORY, TEXT, build_schema
from wakeline.session import session_settings, get_shuffle_partitions
from wakeline.sources import storage
from wakeline.sources.storage import NumberedFolders

PARTITION_COLUMN = "origin_country"
TARGET_FILE_BYTES = 128 << 20
FILE_FORMATS = ("parquet", "orc")

# Estimated bytes per row in Parquet and in a shuffle, used to derive Spark settings from the target file size.
_STORED_ROW_BYTES = 30
_SHUFFLED_ROW_BYTES = 72
# High enough that a small country rarely hashes to the same shuffle partition as a large one and gets split with it.
_COUNTRY_BUCKETS = 2000
_SPLIT_BYTES, _OPEN_FILES = 16 << 20, 64
_FILE_OPTIONS = {"compression": "zstd", "parquet.block.size": _SPLIT_BYTES}
_MAX_FOLDER_NAME_BYTES = 255
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Characters that are percent-encoded (three bytes each) in a partition directory name.
_PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
# A country that is not a valid partition value is partitioned by its hash, with the original in an extra column.
_DIGEST_PREFIX = "sha256-"
_SPELLED_OUT = "exact_country"
_TABLE_NAME_PATTERN = r"(\w+|`[^`]+`)(\.(\w+|`[^`]+`))+"
# Prevents a reader in the same process from listing files while a micro-batch is only partially moved.
_LISTING_LOCK = threading.Lock()


def target_file_size(
    spark: SparkSession, target_bytes: int = TARGET_FILE_BYTES
) -> AbstractContextManager:
    """Temporarily configure rebalanced writes to produce files of roughly ``target_bytes``."""
    rows_per_file = max(1, target_bytes // _STORED_ROW_BYTES)
    return session_settings(
        spark,
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": rows_per_file
            * _SHUFFLED_ROW_BYTES,
            "spark.sql.files.maxRecordsPerFile": rows_per_file * 3 // 2,
        },
    )


def _without_spills(spark: SparkSession) -> AbstractContextManager:
    """Avoid sort spills by temporarily using small input splits and concurrent writers, which need no sort."""
    return session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": _SPLIT_BYTES,
            "spark.sql.maxConcurrentOutputFileWriters": _OPEN_FILES,
        },
    )


def _to_storage_format(df: DataFrame) -> DataFrame:
    country = col(PARTITION_COLUMN)
    dir_name = concat(
        lit(f"{PARTITION_COLUMN}="),
        regexp_replace(country, _PARTITION_ESCAPE_PATTERN, "%00"),
    )
    needs_digest = (
        (octet_length(dir_name) > _MAX_FOLDER_NAME_BYTES)
        | country.contains("\0")
        | (country == _NULL_PARTITION)
    )
    digest = concat(lit(_DIGEST_PREFIX), substring(sha2(_SPELLED_OUT, 256), 1, 2))
    return df.withColumn(_SPELLED_OUT, when(needs_digest, country)).withColumn(
        PARTITION_COLUMN, coalesce(digest, country)
    )


def _build_storage_schema(schema: StructType) -> StructType:
    # Partition discovery moves the partition column last, and a stream's column order must not change.
    fields = build_schema(schema, **{_SPELLED_OUT: TEXT})
    return StructType(sorted(fields, key=lambda field: field.name == PARTITION_COLUMN))


def _restore_country() -> Column:
    return coalesce(_SPELLED_OUT, PARTITION_COLUMN)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class HistoryFiles:
    """The location and file format of a history, plus its catalog table if it was resolved by name."""

    spark: SparkSession
    root: str
    file_format: str
    table: str | None = None

    @classmethod
    def find(cls, spark: SparkSession, history: str) -> "HistoryFiles":
        """Resolve a ``database.name`` table or a path. A path's format is detected from its files (default Parquet)."""
        if not (
            re.fullmatch(_TABLE_NAME_PATTERN, history)
            and spark.catalog.tableExists(history)
        ):
            first_file = (
                next(storage.iter_data_files(spark, history), None)
                if storage.exists(spark, history)
                else None
            )
            return cls(
                spark,
                history,
                "orc" if first_file and first_file.path.endswith(".orc") else "parquet",
            )
        metadata = dict(
            row[:2] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {history}").collect()
        )
        if metadata["Provider"].lower() not in FILE_FORMATS:
            raise ValueError(
                f"{history} is stored as {metadata['Provider']}, not as one of {FILE_FORMATS}"
            )
        return cls(
            spark,
            re.sub(r"/version=\d+$", "", metadata["Location"]),
            metadata["Provider"].lower(),
            history,
        )

    def versions(self) -> NumberedFolders:
        """Return the versions published by compaction."""
        return NumberedFolders(self.spark, self.root, "version")

    def folder(self) -> str:
        """Return the directory that holds the current partitions."""
        return self.versions().newest() or self.root

    def folder_for_appends(self) -> str:
        """Return :meth:`folder`, raising if a Spark file sink's commit log would hide files appended there."""
        path = self.folder()
        if storage.exists(self.spark, f"{path}/_spark_metadata"):
            raise ValueError(
                f"{path} was written by a file sink; compact it in place before adding to it"
            )
        return path

    def write(
        self,
        df: DataFrame,
        path: str,
        mode: str,
        sort_by: Sequence[str] = (),
        size: int = TARGET_FILE_BYTES,
    ) -> int:
        """Write reports partitioned by country, splitting large countries across tasks, and return the row count.

        Each task first clusters its rows by flight, which greatly improves compression.
        """
        spark = df.sparkSession
        observation = Observation()
        num_partitions = max(get_shuffle_partitions(spark), _COUNTRY_BUCKETS)
        clustered_df = _to_storage_format(df).sortWithinPartitions(
            xxhash64("icao24", "callsign")
        )
        rebalanced_df = clustered_df.hint("rebalance", num_partitions, PARTITION_COLUMN)
        if sort_by:
            rebalanced_df = rebalanced_df.sortWithinPartitions(
                PARTITION_COLUMN, *sort_by
            )
        writer = rebalanced_df.observe(
            observation, count("*").alias("rows")
        ).write.options(**_FILE_OPTIONS)
        with target_file_size(spark, size), _without_spills(spark):
            writer.save(path, self.file_format, mode, PARTITION_COLUMN)
        return observation.get["rows"]

    def replace(self, df: DataFrame, sort_by: Sequence[str] = ()) -> None:
        """Publish ``df`` as the next version. It may be derived from the current version."""
        versions = self.versions()
        version = versions.commit(lambda path: self.write(df, path, "error", sort_by))
        if self.table:
            self.spark.sql(
                f"ALTER TABLE {self.table} SET LOCATION {_quote_literal(versions.folder(version))}"
            )

    def read(self, schema: StructType = HISTORY) -> DataFrame:
        """Read the current version. Partition pruning on country only applies if no partition value is hashed."""
        path = self.folder()
        with _LISTING_LOCK:
            df = self.spark.read.load(
                path, self.file_format, _build_storage_schema(schema)
            )
        if storage.has_glob_match(
            self.spark, path, f"{PARTITION_COLUMN}={_DIGEST_PREFIX}*"
        ):
            df = df.withColumn(PARTITION_COLUMN, _restore_country())
        return df.select(*schema.names)


class HistoryBatchWriter(NumberedFolders):
    """Appends streaming micro-batches to a history with exactly-once semantics.

    Each batch is committed atomically to a hidden directory named by batch ID, then its files are moved into the table.
    After a crash, a retry finds that directory and moves the remaining files. It is kept to record the row count.
    """

    def __init__(self, files: HistoryFiles):
        super().__init__(files.spark, f"{files.root}/_stream", "batch")
        self.files = files

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch. Idempotent for a given ``batch_id``."""

        def stage_batch(staging_dir: str) -> None:
            row_count = self.files.write(df, f"{staging_dir}/files", "error")
            storage.make_folder(self.spark, f"{staging_dir}/rows={row_count}")

        target_dir = self.files.folder_for_appends()
        is_new_batch = storage.publish_folder(
            self.spark, self.folder(batch_id), stage_batch
        )
        with _LISTING_LOCK:
            storage.move_partitions(
                self.spark,
                f"{self.folder(batch_id)}/files",
                target_dir,
                tidy=is_new_batch,
            )
        if self.files.table:
            self.spark.catalog.refreshTable(self.files.table)

    def row_count(self) -> int:
        """Return the total row count of all committed micro-batches."""
        return sum(
            NumberedFolders(self.spark, self.folder(batch_id), "rows").numbers()[0]
            for batch_id in self.numbers()
        )


def write_history(
    df: DataFrame,
    history: str,
    append: bool = False,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write reports partitioned by country. The target directory must not exist unless ``append`` is set."""
    files = HistoryFiles.find(df.sparkSession, history)
    files.write(
        df,
        files.folder_for_appends(),
        "append" if append else "error",
        size=target_bytes,
    )
    if files.table:
        files.spark.catalog.refreshTable(files.table)


def read_history(
    spark: SparkSession, history: str, schema: StructType = HISTORY
) -> DataFrame:
    """Read all committed reports. An empty country reads back as null; all others round-trip unchanged."""
    return HistoryFiles.find(spark, history).read(schema)


def stream_history(spark: SparkSession, history: str) -> DataFrame:
    """Stream the history in bounded micro-batches: existing files first, then new files as they arrive."""
    files = HistoryFiles.find(spark, history)
    df = storage.build_bounded_stream_reader(spark).load(
        files.folder(), files.file_format, _build_storage_schema(HISTORY)
    )
    return df.withColumn(PARTITION_COLUMN, _restore_country()).select(*HISTORY.names)


@dataclass(frozen=True)
class HistoryTable:
    """The history as a 19-column catalog table. For hashed partitions, plain SQL returns the hash as the country."""

    spark: SparkSession
    warehouse: str
    database: str
    table: str = "state_history"
    provider: str = "parquet"

    @classmethod
    def in_new_database(cls, spark: SparkSession, warehouse: str) -> "HistoryTable":
        """Return a table in a uniquely named database, for jobs that must start from an empty history."""
        return cls(spark, warehouse, f"wakeline_{uuid.uuid4().hex}")

    @property
    def name(self) -> str:
        """The qualified name, quoted for use in SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(self.table)}"

    def create(self) -> "HistoryTable":
        """Create the database and table if they do not exist. Files already at the location become table data."""
        if self.spark.catalog.tableExists(self.name):
            return self
        # Qualify the path, or the catalog would resolve a relative location against its own warehouse directory.
        database_path = storage.qualify_path(
            self.spark, f"{self.warehouse}/{self.database}"
        )
        location = HistoryFiles(
            self.spark, f"{database_path}/{self.table}", self.provider
        ).folder()
        storage.make_folder(self.spark, location)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} LOCATION {_quote_literal(database_path)}"
        )
        # Discover partitions by file listing so that writers need not register them in the metastore.
        with session_settings(
            self.spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}
        ):
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({HISTORY.toDDL()}) USING {_quote_identifier(self.provider)} "
                f"PARTITIONED BY ({PARTITION_COLUMN}) LOCATION {_quote_literal(location)}"
            )
        return self

    def streamed_batches(self) -> HistoryBatchWriter:
        """Return the micro-batch writer that serves as this table's streaming sink."""
        return HistoryBatchWriter(HistoryFiles.find(self.spark, self.name))

    def append(self, df: DataFrame) -> None:
        """Append reports without deduplicating them or modifying existing rows."""
        write_history(df.select(*HISTORY.names), self.create().name, append=True)

    def read(self) -> DataFrame:
        """Read all committed reports."""
        return read_history(self.spark, self.name)
