"""Exact deduplication by deterministic block ids, using only DataFrame operations.

Texts are split into fixed-size blocks, which are sorted to give each distinct block an integer id (the ``name``
column). Adjacent ids are paired and the pairs are assigned ids in the same way, until each text is reduced to one id.
Two texts end with the same id at the same level only if their bytes are identical. Hashes are used to partition rows
and to distinguish rows that share a ``doc_id``; they never determine text equality.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    explode,
    explode_outer,
    greatest,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from wakeline.llm.documents import DOCUMENT_KEY, digest, filter_kept_rows, text_bytes
from wakeline.operators.joins import balanced_join
from wakeline.session import (
    materialize_with_metrics,
    new_workspace_path,
    get_shuffle_partitions,
)
from wakeline.sources.tables import write_table

BLOCK_BYTES = 1024

# Use many more buckets than tasks to balance the load. Symbol ids do not depend on the session's partitioning.
_BUCKETS = 1 << 20
_MAX_HOT_SYMBOLS = 1 << 15
_MIN_HOT_ROWS = 64


def _split_into_blocks(docs: DataFrame, size: int) -> DataFrame:
    """Return one row per block: its document key, the document's ``width`` in blocks, its ``position`` and bytes."""
    texts = docs.select("doc_id", digest(), text_bytes().alias("bytes"))
    texts = texts.withColumn(
        "width", greatest(ceil(length("bytes") / size).cast("int"), lit(1))
    )
    exploded_df = texts.withColumn(
        "position", explode_outer(sequence(lit(0), col("width") - 1))
    )
    block = substring("bytes", col("position") * size + 1, size)
    return exploded_df.select(
        *DOCUMENT_KEY,
        "width",
        "position",
        lit(1).cast("long").alias("copies"),
        block.alias("symbol")
    )


def _bucket_rank_id(bucket: Column) -> Column:
    """Build a symbol id from its bucket and its dense rank within that bucket."""
    return (
        dense_rank().over(Window.partitionBy(bucket).orderBy("symbol")).cast("long")
        * _BUCKETS
        + bucket
    )


def _bucket(*columns: str) -> Column:
    return pmod(xxhash64(*columns), lit(_BUCKETS))


def _find_hot_keys(
    symbols: DataFrame, limit: float | None
) -> tuple[DataFrame | None, float | None]:
    """Return the symbol hashes with more than ``limit`` rows and the limit used, or (None, None) if there are none.

    ``limit`` defaults to the average row count per task. There are fewer hot keys than tasks, and never more than
    ``_MAX_HOT_SYMBOLS``.
    """
    counts = symbols.groupBy(xxhash64("symbol").alias("route")).count()
    rows_per_task = F.sum("count") / min(
        get_shuffle_partitions(symbols.sparkSession), _MAX_HOT_SYMBOLS
    )
    threshold = (
        lit(limit)
        if limit
        else counts.agg(greatest(rows_per_task, lit(_MIN_HOT_ROWS))).scalar()
    )
    hot_keys = counts.withColumn("limit", threshold).filter(col("count") > col("limit"))
    hot_keys, metrics = materialize_with_metrics(hot_keys, limit=F.max("limit"))
    return hot_keys.select("route") if metrics["limit"] else None, metrics["limit"]


def _assign_symbol_ids(symbols: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
    """Replace each ``symbol`` with its integer id in the ``name`` column.

    Hot symbols get negative ids from a separate broadcast lookup. Their rows are salted to avoid skew and shuffled
    without their bytes.
    """
    if hot_keys is None:
        return symbols.withColumn("name", _bucket_rank_id(_bucket("symbol"))).drop(
            "symbol"
        )

    hot_rows = symbols.join(broadcast(hot_keys), xxhash64("symbol") == col("route"))
    hot_symbols = hot_rows.groupBy("route").agg(F.min("symbol").alias("symbol"))
    hot_symbols = hot_symbols.select(
        "symbol", (-_bucket_rank_id(_bucket("symbol"))).alias("name")
    )
    is_cold = isnull("name")
    bucket = when(is_cold, _bucket("symbol")).otherwise(
        xxhash64("doc_id", "position", spark_partition_id())
    )
    salted_df = symbols.join(broadcast(hot_symbols), "symbol", "left")
    salted_df = salted_df.withColumns(
        {"bucket": bucket, "symbol": when(is_cold, col("symbol"))}
    )
    return salted_df.withColumn(
        "name", coalesce("name", _bucket_rank_id(col("bucket")))
    ).drop("symbol", "bucket")


def _pair_adjacent_ids(symbol_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's symbols. Documents with a single id are marked ``is_done``."""
    left, right = (
        F.max(when(col("position") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    return (
        symbol_ids.groupBy(
            *DOCUMENT_KEY, "width", shiftright("position", 1).alias("position")
        )
        .agg(
            F.sum(when(col("position") == 0, col("copies"))).alias("copies"),
            struct(left.alias("left"), coalesce(right, lit(0)).alias("right")).alias(
                "symbol"
            ),
        )
        .withColumns(
            {"is_done": col("width") == 1, "width": shiftright(col("width") + 1, 1)}
        )
    )


def assign_text_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one row per document, with its number of ``copies`` and the ``level`` and ``name`` identifying its text.

    Text is shuffled once. Each level halves the number of ids and is written to the shared workspace.
    """
    symbols = _split_into_blocks(docs, block_bytes)
    finished_dfs = []
    hot_keys, limit = _find_hot_keys(symbols, None)
    for level in count():
        pairs = write_table(
            _pair_adjacent_ids(_assign_symbol_ids(symbols, hot_keys)),
            new_workspace_path(docs.sparkSession, "names"),
        )
        text_id_columns = lit(level).alias("level"), col("symbol.left").alias("name")
        finished_dfs.append(
            pairs.filter("is_done").select(*DOCUMENT_KEY, "copies", *text_id_columns)
        )
        symbols = pairs.filter(~col("is_done")).drop("is_done")
        if symbols.isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs)
        # A pair is no more frequent than its parts, so once a level has no hot keys, later levels have none either.
        if hot_keys is not None:
            hot_keys, _ = _find_hot_keys(symbols, limit)


def _with_duplicate_groups(docs: DataFrame, block_bytes: int) -> DataFrame:
    text_ids = assign_text_ids(docs, block_bytes)
    groups = text_ids.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    joined_df = balanced_join(
        text_ids, groups.filter(col("group_size") > 1), ["level", "name"], "left"
    )
    singleton_defaults = {
        "keep_id": coalesce("keep_id", "doc_id"),
        "group_size": coalesce("group_size", "copies"),
    }
    return joined_df.withColumns(singleton_defaults).withColumn(
        "kept", col("doc_id").eqNullSafe(col("keep_id"))
    )


def find_duplicate_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``doc_id``, the text's ``digest``, ``keep_id``, ``group_size`` and ``kept`` for each input row.

    Among rows with identical text, the one with the largest id is kept. Null text is treated as empty, and a null id
    ranks below all others. Duplicate rows all count toward ``group_size``, but exactly one row per group is kept.
    Other columns are ignored.
    """
    exploded_df = _with_duplicate_groups(docs, block_bytes).withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    return exploded_df.select(
        *DOCUMENT_KEY,
        "keep_id",
        "group_size",
        (col("kept") & (col("copy") == 1)).alias("kept")
    )


def drop_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that :func:`find_duplicate_groups` marks as kept, with their columns unchanged."""
    return filter_kept_rows(docs, _with_duplicate_groups(docs, block_bytes))
