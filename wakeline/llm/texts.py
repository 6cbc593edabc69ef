"""Run vectorised kernels over whole texts in bounded memory, and tokenize texts into hashed words."""

import string
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import DataType

from wakeline.functions.columns import ColumnOrName
from wakeline.llm.arrays import (
    GOLDEN,
    to_ragged_bytes,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    runs,
)
from wakeline.session import session_settings

SLICE_BYTES = 1 << 20
BATCH_BYTES = 3 << 20


def _build_byte_class_table(classify: Callable[[str], int]) -> bytes:
    return bytes(classify(chr(byte)) for byte in range(256))


def _is_word_char(byte: str) -> bool:
    return byte.isalnum() or not byte.isascii()


# A word is a run of bytes of the same non-zero class. All non-ASCII characters count as letters.
NON_BLANK = _build_byte_class_table(lambda byte: byte not in string.whitespace)
ALPHANUMERIC = _build_byte_class_table(_is_word_char)
ALPHANUMERIC_OR_SYMBOLS = _build_byte_class_table(
    lambda byte: 0 if byte in string.whitespace else 1 if _is_word_char(byte) else 2
)


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Prepare text for the kernels by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit("")).alias("text")


def small_batch_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit Arrow batches to about ``BATCH_BYTES``. A task holds only a few copies of a batch."""
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}
    )


def _release_freed_memory() -> None:
    """Release unused memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_bounds(column: pa.Array, limit: int) -> Iterable[tuple[int, int]]:
    """Return the ``(start, length)`` of each slice of about ``limit`` bytes."""
    starts = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())[:-1]
    return zip(*runs(starts // limit))


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices whose ``text`` exceeds ``limit`` bytes by at most one text. Texts are never split."""
    for batch in batches:
        for start, length in slice_bounds(batch["text"], limit):
            yield batch.slice(start, length)
    _release_freed_memory()


def sliced_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    limit: int = SLICE_BYTES,
) -> Callable:
    """Create an Arrow UDF that applies ``kernel`` to a string or binary column in slices of about ``limit`` bytes."""

    def apply_kernel(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for start, length in slice_bounds(column, limit):
                yield kernel(column.slice(start, length))
        _release_freed_memory()

    return arrow_udf(apply_kernel, return_type)


class TokenizedTexts(NamedTuple):
    """Word spans for a batch of texts: ``data[starts[i]:ends[i]]`` is a word, and ``offsets`` groups words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte blocks."""
        block_counts = (self.ends - self.starts + 7) >> 3
        block_starts = np.repeat(self.starts, block_counts) + 8 * concat_ranges(
            0, block_counts
        )
        remaining_bytes = (np.repeat(self.ends, block_counts) - block_starts).view(
            np.uint64
        )
        word_blocks = sliding_uint64(self.data)[block_starts] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        return row_sums(
            mix64(word_blocks + remaining_bytes * GOLDEN),
            lengths_to_offsets(block_counts),
        )


def split_words(texts: pa.Array, class_table: bytes) -> TokenizedTexts:
    """Split texts into words using a byte class lookup table, such as ``NON_BLANK``."""
    data, text_offsets = to_ragged_bytes(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_idx = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[word_idx]
    return TokenizedTexts(
        data, starts, boundaries[word_idx + 1], np.searchsorted(starts, text_offsets)
    )
