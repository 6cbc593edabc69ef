"""Atomically committed, numbered directories for any file system that supports atomic rename.

These provide idempotent appends and atomic overwrites on plain Parquet. Each location supports a single writer
at a time. Committed data is never deleted here: use storage lifecycle rules to expire old versions.
"""

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_extract
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

BATCH_BYTES_SETTING = "spark.wakeline.microBatchBytes"
DEFAULT_BATCH_BYTES = 8 << 30


class DataFile(NamedTuple):
    """A file's full path and size in bytes."""

    path: str
    size: int


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def has_glob_match(spark: SparkSession, path: str, pattern: str) -> bool:
    """Return whether the name of any direct child of a directory matches a glob pattern."""
    fs, hadoop_path = _resolve(spark, path)
    return (
        len(
            fs.listStatus(
                hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
            )
        )
        > 0
    )


def iter_data_files(spark: SparkSession, path: str) -> Iterator[DataFile]:
    """Lazily and recursively list the non-hidden files at or under ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    visible_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter("[!_.]*")

    def walk(folder) -> Iterator[DataFile]:
        for status in fs.listStatus(folder, visible_filter):
            if status.isFile():
                yield DataFile(status.getPath().toString(), status.getLen())
            else:
                yield from walk(status.getPath())

    return walk(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def publish_folder(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> bool:
    """Call ``write`` on a hidden staging directory, then rename it to ``path``. Return False if ``path`` exists."""
    fs, target = _resolve(spark, path)
    if fs.exists(target):
        return False
    staging_dir = f"{target.getParent().toString()}/_pending-{uuid.uuid4().hex}"
    write(staging_dir)
    if fs.exists(target) or not fs.rename(_resolve(spark, staging_dir)[1], target):
        raise OSError(f"could not publish {path}; is another job writing there?")
    return True


def move_partitions(spark: SparkSession, staged: str, table: str, tidy: bool) -> None:
    """Move the files of each partition directory under ``staged`` into the matching table partition.

    An interrupted move can be completed by retrying it. A caller that has just staged the files sets ``tidy`` to
    delete the staged partition directories once they are empty.
    """
    (fs, source), (_, target) = _resolve(spark, staged), _resolve(spark, table)
    make_path = spark._jvm.org.apache.hadoop.fs.Path
    for partition in (
        status.getPath() for status in fs.listStatus(source) if status.isDirectory()
    ):
        target_partition = make_path(target, partition.getName())
        moves = [(partition, target_partition)]
        if partition_exists := fs.exists(target_partition):
            files = [status.getPath() for status in fs.listStatus(partition)]
            moves = [
                (file, make_path(target_partition, file.getName())) for file in files
            ]
        if not all(fs.rename(*move) for move in moves):
            raise OSError(f"could not move {partition.toString()} into {table}")
        if tidy and partition_exists:
            fs.delete(partition, False)


def _set_mtimes_in_path_order(spark: SparkSession, folder: str) -> None:
    """Set increasing modification times on new files so that a file stream reads them in path order."""
    fs = _resolve(spark, folder)[0]
    make_path = spark._jvm.org.apache.hadoop.fs.Path
    mtime_ms = 0
    for file in sorted(
        iter_data_files(spark, folder), key=lambda file: (len(file.path), file.path)
    ):
        mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
        fs.setTimes(make_path(file.path), mtime_ms, -1)
    time.sleep(max(mtime_ms / 1000 - time.time(), 0))


def build_bounded_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a file stream reader that processes a backlog oldest first, in size-limited micro-batches."""
    return spark.readStream.option(
        "maxBytesPerTrigger",
        spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)),
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


class NumberedFolders:
    """A set of write-once directories named ``<path>/<label>=<number>``."""

    def __init__(self, spark: SparkSession, path: str, label: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.label = label

    def folder(self, number: int) -> str:
        """Return the directory path for ``number``."""
        return f"{self.path}/{self.label}={number}"

    def numbers(self, up_to: int | None = None) -> list[int]:
        """Return the committed numbers in ascending order, optionally capped at ``up_to`` (inclusive)."""
        name_parts = (name.partition("=") for name in list_names(self.spark, self.path))
        committed = sorted(
            int(number) for label, _, number in name_parts if label == self.label
        )
        return [number for number in committed if up_to is None or number <= up_to]

    def newest(self, up_to: int | None = None) -> str | None:
        """Return the highest-numbered directory, optionally capped at ``up_to``. An exact match avoids a listing."""
        if up_to is not None and exists(self.spark, self.folder(up_to)):
            return self.folder(up_to)
        numbers = self.numbers(up_to)
        return self.folder(numbers[-1]) if numbers else None

    def next_number(self) -> int:
        """Return the highest committed number plus one, or 0 if nothing has been committed."""
        return max(self.numbers(), default=-1) + 1

    def commit(self, write: Callable[[str], None], number: int | None = None) -> int:
        """Commit a directory as ``number`` (default: the next number). Committing an existing number is a no-op."""
        number = self.next_number() if number is None else number
        publish_folder(self.spark, self.folder(number), write)
        return number


class AppendLog(NumberedFolders):
    """An append-only Parquet table of atomically committed segments, readable as a batch or a stream."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, "segment")
        self.schema = schema

    def append(
        self, df: DataFrame, number: int | None = None, partition_by: Sequence[str] = ()
    ) -> int:
        """Append a segment. Pass the micro-batch ID as ``number`` to make replays idempotent."""

        def write_segment(folder: str) -> None:
            df.select(*self.schema.names, *partition_by).write.partitionBy(
                *partition_by
            ).parquet(folder)
            _set_mtimes_in_path_order(self.spark, folder)

        return self.commit(write_segment, number)

    def read(self, up_to: int | None = None) -> DataFrame:
        """Read the currently committed segments, optionally capped at ``up_to`` (inclusive)."""
        folders = [self.folder(number) for number in self.numbers(up_to)]
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )

    def read_stream(self, first_segment: int = 0, bounded: bool = True) -> DataFrame:
        """Stream the log in segment and file name order. Micro-batch size is unlimited if ``bounded`` is False."""
        make_folder(self.spark, self.path)
        reader = (
            build_bounded_stream_reader(self.spark)
            if bounded
            else self.spark.readStream
        )
        df = (
            reader.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )
        if first_segment == 0:
            return df
        # File path predicates are pushed down to the file listing, so skipped files are never opened.
        segment = regexp_extract(
            "_metadata.file_path", rf".*/{self.label}=(\d+)/", 1
        ).try_cast("long")
        return df.filter(segment >= first_segment)


class FoldedTable(NumberedFolders):
    """A table that a stream maintains incrementally by storing only each micro-batch's changes.

    ``fold`` merges the changes of consecutive batches; applied to all batches, it yields the full table. Every 8th
    segment compacts the last 8 batches, every 64th the last 64, and so on. After n batches, a row has been
    rewritten log(n) times and a read opens at most 7 log(n) segments.
    """

    FAN_IN = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        fold: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, "segment")
        self.schema, self.fold = schema, fold

    def _span(self, number: int) -> int:
        num_batches = 1
        while (number + 1) % (num_batches * self.FAN_IN) == 0:
            num_batches *= self.FAN_IN
        return num_batches

    def changes(self, up_to: int, after: int = -1) -> DataFrame:
        """Read the segments covering a range of batches, without merging them."""
        folders = []
        while up_to > after:
            folders.append(self.folder(up_to))
            up_to -= self._span(up_to)
        return (
            self.spark.read.schema(self.schema).parquet(*folders)
            if folders
            else create_empty_df(self.spark, self.schema)
        )

    def apply(self, changes: DataFrame, number: int) -> int:
        """Commit a batch's changes. Numbers must be consecutive from 0; repeating one is a no-op."""
        df = changes.select(*self.schema.names).union(
            self.changes(number - 1, after=number - self._span(number))
        )
        return self.commit(
            self.fold(df).select(*self.schema.names).write.parquet, number
        )

    def read(self) -> DataFrame:
        """Read the table as of the latest batch."""
        return self.fold(self.changes(self.next_number() - 1)).select(
            *self.schema.names
        )


class VersionedTable(NumberedFolders):
    """A Parquet table that is overwritten atomically, so readers always see a single complete version."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, "version")
        self.schema = schema

    def replace(self, df: DataFrame, number: int | None = None) -> int:
        """Commit ``df`` as a new version. It may be derived from an earlier version."""
        return self.commit(df.select(*self.schema.names).write.parquet, number)

    def read(self, up_to: int | None = None) -> DataFrame:
        """Read the latest version, optionally capped at ``up_to``. Return an empty DataFrame if there is none."""
        folder = self.newest(up_to)
        if folder is None:
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(folder)
            .select(*self.schema.names)
        )
