"""Bin-pack tokenised documents into fixed-capacity sequences, splitting only documents that exceed the capacity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from wakeline.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from wakeline.llm.bin_completion import pack_sizes
from wakeline.llm.bpe import ENCODING_SLICE_BYTES, BytePairCodec
from wakeline.llm.texts import small_batch_settings, iter_text_slices, sanitize_text
from wakeline.operators.sequences import number_rows
from wakeline.session import materialize_with_metrics

MAX_SEQUENCE_LENGTH = 2048


def tokenize_and_split(
    docs: DataFrame,
    codec: BytePairCodec,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenise each full ``text``, append ``end_id``, and split the result into pieces of up to ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, the 0-based ``piece`` index, its ``start`` token offset in the document,
    its ``length`` and its token ``ids``. Null or empty text produces a single piece containing only ``end_id``.
    Duplicate rows and null document ids are preserved, and other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, ENCODING_SLICE_BYTES):
            ids, offsets = codec.encode_terminated(batch["text"], end_id)
            piece_counts = -(-np.diff(offsets) // capacity)
            row = lengths_to_row_indices(piece_counts)
            piece = concat_ranges(0, piece_counts)
            bounds = np.append(offsets[row] + piece * capacity, len(ids))
            columns = [
                batch["doc_id"].take(row),
                piece.astype(np.int32),
                piece * capacity,
                np.diff(bounds),
            ]
            yield pa.record_batch(
                [*columns, to_binary_column(ids, bounds)],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _place(
    lengths: np.ndarray, capacity: int, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset within that bin. ``lengths`` must be sorted in ascending order."""
    bins = pack_sizes(lengths.tolist(), capacity, max_steps)
    sizes = np.concatenate(bins)
    counts = np.array([len(items) for items in bins])
    global_offsets = lengths_to_offsets(sizes)[:-1]
    bin_ids = lengths_to_row_indices(counts)
    order = np.argsort(sizes, kind="stable")
    return (
        bin_ids[order],
        (global_offsets - global_offsets[lengths_to_offsets(counts)[bin_ids]])[order],
    )


def pack(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    pool_size: int = 8192,
    steps_per_piece: int = 50,
) -> DataFrame:
    """Pack rows contiguously into sequences by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Rows are sorted by length and distributed round-robin into pools of at most ``pool_size``, so all pools have a
    similar length distribution. Each pool is packed by bin completion, using the best packing found so far if the
    search hits its step limit. Every row is packed, including duplicates. Existing ``sequence_id`` and ``offset``
    columns are replaced and all others pass through. Raises ``ValueError`` if a length is null or is not between 1
    and ``capacity``.
    """
    df = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    # A unique tiebreaker lets the sort spread identical rows across tasks.
    df = df.withColumn("serial", monotonically_increasing_id())
    valid_count = count_if(col("row.length").between(1, capacity))
    with small_batch_settings(pieces.sparkSession):
        df, metrics = materialize_with_metrics(df, all=count("*"), fitting=valid_count)
    if metrics["all"] != metrics["fitting"]:
        raise ValueError(f"every length must be from 1 to {capacity}")
    n_pools = max(-(-metrics["all"] // pool_size), 1)

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        rows = pool.sort_by("rank")["row"].combine_chunks()
        bin_ids, offsets = _place(
            rows.field("length").to_numpy(), capacity, steps_per_piece * pool_size
        )
        return pa.table(
            {
                "row": rows,
                "sequence_id": bin_ids * n_pools + key[0].as_py(),
                "offset": offsets,
            }
        )

    ranked = number_rows(df, ["row.length", xxhash64("row"), "serial"], "rank")
    schema = (
        StructType([df.schema["row"]]).add("sequence_id", "long").add("offset", "long")
    )
    packed = (
        ranked.withColumn("pool", col("rank") % n_pools)
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )
    return packed.select("row.*", "sequence_id", "offset")
