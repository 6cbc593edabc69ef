"""Write and read binary shards of token ids, pre-shuffled into training order.

Token ids are concatenated into one stream and split into fixed-length sequences. A keyed Feistel permutation assigns
each sequence a global slot, and each range of slots is written as one file with a fixed stride. Readers scan the
files sequentially and can resume at any slot by computing its shard and byte offset.
"""

import json
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, shiftright, xxhash64

from wakeline.llm.arrays import (
    to_binary_column,
    to_ragged_bytes,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    runs,
)
from wakeline.llm.bpe import ENCODING_SLICE_BYTES, BytePairCodec
from wakeline.llm.documents import DOCUMENT_KEY, digest, fetch_rows
from wakeline.llm.feistel import FeistelPermutation
from wakeline.llm.texts import sliced_udf, iter_text_slices, sanitize_text
from wakeline.operators.sequences import MergeableAggregate, with_running_totals
from wakeline.session import materialize_with_metrics, get_shuffle_partitions
from wakeline.sources import storage

MAX_SHARD_BYTES = 32 << 20

_LAYOUT_FILE = "layout.json"
_SEGMENT_SCHEMA = "shard int, slot long, offset long, doc_id long, ids binary"
_INDEX_SCHEMA = "slot long, sequence long, shard long, byte_offset long, n_tokens long, crc32 long, doc_ids array<long>"


class ShardLayout(NamedTuple):
    """Metadata required to read a shard directory."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int
    key: str

    @property
    def sequences(self) -> int:
        """The number of sequences. The last sequence in the stream is padded with ``end_id``."""
        return -(-self.tokens // self.sequence_length)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def permutation(self) -> FeistelPermutation:
        """Return the mapping between sequence indices in the stream and shuffled slots."""
        return FeistelPermutation(self.sequences, self.key)


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path.removeprefix("file://").removeprefix("file:"))


def _write_atomically(path: str, name: str, content: bytes | np.ndarray) -> None:
    """Write a file atomically. Task retries write identical bytes, so it does not matter which attempt commits last."""
    fs, directory = _resolve_filesystem(path)
    temp_path = f"{directory}/_pending-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    fs.move(temp_path, f"{directory}/{name}")


def _split_at_sequence_boundaries(
    batch: pa.RecordBatch, codec: BytePairCodec, layout: ShardLayout
) -> pa.RecordBatch:
    """Encode documents and split them at sequence boundaries, using their ``start`` offsets in the token stream."""
    ids, offsets = codec.encode_terminated(batch["text"], layout.end_id)
    start = batch["start"].to_numpy()
    seq_length = layout.sequence_length
    first_seq = start // seq_length
    last_seq = (start + np.diff(offsets) - 1) // seq_length
    row_idx = lengths_to_row_indices(last_seq - first_seq + 1)
    sequence = concat_ranges(first_seq, last_seq - first_seq + 1)
    segment_start = np.maximum(sequence * seq_length, start[row_idx])
    segments = to_binary_column(
        ids.astype(layout.dtype),
        np.append(offsets[row_idx] + segment_start - start[row_idx], len(ids)),
    )
    slot = layout.permutation().slots(sequence)
    shard = (slot // layout.shard_sequences).astype(np.int32)
    columns = [
        shard,
        slot,
        segment_start % seq_length,
        batch["doc_id"].take(row_idx),
        segments,
    ]
    return pa.record_batch(columns, ["shard", "slot", "offset", "doc_id", "ids"])


def _write_shard(segments: pa.Table, path: str, layout: ShardLayout) -> pa.Table:
    """Write one shard from its segments and return its index rows."""
    segments = segments.sort_by([("slot", "ascending"), ("offset", "ascending")])
    data, bounds = to_ragged_bytes(segments["ids"].combine_chunks())
    ids, slot = data.view(layout.dtype), segments["slot"].to_numpy()
    slot_offsets = lengths_to_offsets(runs(slot)[1])
    token_offsets, slot = bounds[slot_offsets] // ids.itemsize, slot[slot_offsets[:-1]]
    ids = np.insert(
        ids,
        np.repeat(token_offsets[1:], layout.sequence_length - np.diff(token_offsets)),
        layout.end_id,
    )
    shard, index_in_shard = np.divmod(slot, layout.shard_sequences)
    _write_atomically(path, _shard_name(shard[0]), ids)
    index = {
        "slot": slot,
        "sequence": layout.permutation().indexes(slot),
        "shard": shard,
        "byte_offset": index_in_shard * layout.stride,
        "n_tokens": np.diff(token_offsets),
        "crc32": [
            zlib.crc32(sequence)
            for sequence in ids.reshape(len(slot), layout.sequence_length)
        ],
        "doc_ids": pa.ListArray.from_arrays(
            slot_offsets, segments["doc_id"].combine_chunks()
        ),
    }
    return pa.table(index)


def _assign_token_offsets(
    docs: DataFrame, codec: BytePairCodec
) -> tuple[DataFrame, int]:
    """Return each row's ``text`` with its ``start`` offset in the token stream, and the total token count."""
    count_tokens = sliced_udf(
        lambda texts: pa.array(np.diff(codec.encode(texts)[1]) + 1),
        "long",
        ENCODING_SLICE_BYTES,
    )
    doc_sizes = docs.select(
        "doc_id", digest(), count_tokens(sanitize_text()).alias("size")
    )
    copy_counts = doc_sizes.groupBy(*DOCUMENT_KEY, "size").agg(
        count("*").alias("copies")
    )
    token_span = col("size") * col("copies")
    doc_sizes, metrics = materialize_with_metrics(copy_counts, all=F.sum(token_span))
    # Order the stream by hash so that adjacent documents are unrelated and running total chunks are balanced.
    chunk = shiftright(xxhash64(*DOCUMENT_KEY), 52)
    doc_offsets = with_running_totals(
        doc_sizes,
        [],
        DOCUMENT_KEY,
        chunk,
        start=MergeableAggregate(F.sum, token_span, "before"),
    ).fillna(0, "start")
    starts = F.sequence("start", col("start") + token_span - 1, "size")
    rows = fetch_rows(docs.select("doc_id", "text"), doc_offsets)
    return (
        rows.select(
            "doc_id", sanitize_text("row.text"), explode(starts).alias("start")
        ),
        metrics["all"] or 0,
    )


def write_shards(
    docs: DataFrame,
    codec: BytePairCodec,
    path: str,
    key: str,
    end_id: int,
    sequence_length: int = 2048,
    shard_sequences: int | None = None,
) -> DataFrame:
    """Write all documents to the new directory ``path``, shuffled by ``key``, and return the index.

    The index, also saved in the directory, has one row per sequence: its ``slot``, its position in the stream as
    ``sequence``, its ``shard`` and ``byte_offset``, its ``n_tokens`` excluding padding, the ``crc32`` of its bytes and
    its ``doc_ids`` in order. Slots depend only on the documents and the key, not on partitioning. By default
    there is one shard per shuffle partition, or more if a shard would exceed ``MAX_SHARD_BYTES``.

    Each document ends with ``end_id``, so a null or empty text encodes to just that id. Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input produces no shards. To avoid storing token ids, texts are
    encoded twice, the first time only to count tokens. ``layout.json`` is written last as the completion marker.
    """
    spark = docs.sparkSession
    path = storage.qualify_path(spark, path)
    if storage.exists(spark, path):
        raise FileExistsError(path)
    docs_with_offsets, num_tokens = _assign_token_offsets(docs, codec)
    layout = ShardLayout(
        num_tokens,
        sequence_length,
        1,
        "<u2" if max(codec.size - 1, end_id) < 1 << 16 else "<u4",
        end_id,
        key,
    )
    default_shard_sequences = min(
        -(-layout.sequences // get_shuffle_partitions(spark)),
        MAX_SHARD_BYTES // layout.stride,
    )
    layout = layout._replace(
        shard_sequences=shard_sequences or max(default_shard_sequences, 1)
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_at_sequence_boundaries(batch, codec, layout)
            for batch in iter_text_slices(batches, ENCODING_SLICE_BYTES)
        )

    def write_segments(segments: pa.Table) -> pa.Table:
        return _write_shard(segments, path, layout)

    storage.make_folder(spark, path)
    segments = docs_with_offsets.mapInArrow(
        split_documents, _SEGMENT_SCHEMA
    ).repartitionById(get_shuffle_partitions(spark), "shard")
    segments.groupBy("shard").applyInArrow(write_segments, _INDEX_SCHEMA).write.parquet(
        f"{path}/index"
    )
    _write_atomically(path, _LAYOUT_FILE, json.dumps(layout._asdict()).encode())
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_layout(path: str) -> ShardLayout:
    """Read the layout of a completed shard directory. ``path`` must be an absolute path or a URI."""
    fs, directory = _resolve_filesystem(path)
    with fs.open_input_stream(f"{directory}/{_LAYOUT_FILE}") as file:
        return ShardLayout(**json.load(file))


def read_sequences(path: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order for a data loader, seeking directly to ``first_slot``."""
    layout, (fs, directory) = read_layout(path), _resolve_filesystem(path)
    slot = first_slot
    while slot < layout.sequences:
        shard, index_in_shard = divmod(slot, layout.shard_sequences)
        end_slot = min(slot - index_in_shard + layout.shard_sequences, layout.sequences)
        with fs.open_input_file(f"{directory}/{_shard_name(shard)}") as file:
            file.seek(index_in_shard * layout.stride)
            for _ in range(slot, end_slot):
                yield np.frombuffer(
                    file.read(layout.stride), layout.dtype, layout.sequence_length
                )
        slot = end_slot
