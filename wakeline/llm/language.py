"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary built from sample text. A text is assigned the language whose
dictionary compresses it best, and is rejected if the margin over the second-best language is too small.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    create_map,
    desc,
    exp,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from wakeline.llm.texts import sliced_udf, sanitize_text

UNDETERMINED = "und"
MIN_MARGIN = 0.01

_COMPRESSION_LEVEL = 6
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
# Zstandard stores a block uncompressed unless it shrinks, so without padding all languages would tie on short texts.
_PADDING = bytes(64)
# Compress long texts in segments, otherwise back-references into the text itself would outweigh the dictionary.
_SEGMENT_BYTES = 4096
# The margin at which the score reaches 1 - 1/e.
_CONFIDENT_MARGIN = 0.05


def _normalise_text(text: str) -> bytes:
    """Lowercase the text and collapse ASCII non-letters, which carry no language signal, into single spaces."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_LETTERS_ONLY).split(), b""]
    )


def _compressed_size(compressor: zstandard.ZstdCompressor, data: bytes) -> int:
    starts = range(0, len(data), _SEGMENT_BYTES)
    return sum(
        len(compressor.compress(data[start : start + _SEGMENT_BYTES] + _PADDING))
        for start in starts
    )


class LanguageModel:
    """A language classifier with one compression dictionary per language, ordered from most to least common."""

    def __init__(self, languages: Sequence[str], dictionaries: Sequence[bytes]):
        self.languages = list(languages)
        self.dictionaries = list(dictionaries)

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "dictionaries": self.dictionaries}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        zstd_dicts = [
            zstandard.ZstdCompressionDict(raw, zstandard.DICT_TYPE_RAWCONTENT)
            for raw in self.dictionaries
        ]
        for zstd_dict in zstd_dicts:
            zstd_dict.precompute_compress(level=_COMPRESSION_LEVEL)
        return [
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL, zstd_dict, write_content_size=False
            )
            for zstd_dict in zstd_dicts
        ]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``lang_pred`` and ``margin``, the relative size saving over the second-best language."""
        predictions = np.full(len(texts), UNDETERMINED, dtype=object)
        margin = np.zeros(len(texts))
        valid_idx = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        )
        if self.languages and len(valid_idx):
            normalised = [
                _normalise_text(text) for text in texts.take(valid_idx).to_pylist()
            ]
            sizes = np.array(
                [
                    [_compressed_size(compressor, data) for data in normalised]
                    for compressor in self._compressors
                ]
            )
            predictions[valid_idx] = np.array(self.languages, dtype=object)[
                sizes.argmin(axis=0)
            ]
            sizes.sort(axis=0)
            margin[valid_idx] = 1 - sizes[0] / sizes[1] if len(sizes) > 1 else 1
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), margin], ["lang_pred", "margin"]
        )


def fit(
    docs: DataFrame,
    samples: int = 256,
    dictionary_bytes: int = 128 << 10,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a :class:`LanguageModel` on the documents with a non-null ``lang`` and at least one letter in ``text``.

    Each dictionary holds excerpts from the middle of at most ``samples`` documents in its language, sampled by a hash
    of their id. Raises ``ValueError`` if there are more than ``max_languages`` languages, to bound the model size.
    """
    labelled = docs.filter(isnotnull("lang")).select(
        "lang", xxhash64("doc_id").alias("draw"), sanitize_text()
    )
    counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(
            f"the documents are labelled with more than {max_languages} languages"
        )
    if not counts:
        return LanguageModel([], [])

    doc_count = create_map(*(lit(value) for row in counts for value in row))[
        col("lang")
    ]
    # Take longer excerpts for rare languages, so that their dictionaries are as large as the others.
    excerpt_length = ceil(dictionary_bytes / least(doc_count, lit(samples))).cast("int")
    start = greatest(((length("text") - excerpt_length) / 2).cast("int"), lit(1))
    sampled = labelled.filter(pmod("draw", doc_count) < 2 * samples).filter(
        col("text").rlike(r"\p{L}")
    )
    excerpts = sampled.select(
        "lang", "draw", substring("text", start, excerpt_length).alias("text")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    contents = {row.lang: bytearray() for row in counts}
    for row in sorted(
        excerpts.select("lang", rank.alias("place"), "text")
        .filter(col("place") <= samples)
        .collect()
    ):
        contents[row.lang] += _normalise_text(row.text)
    contents = {lang: content for lang, content in contents.items() if content}
    return LanguageModel(
        contents,
        [bytes(content[:dictionary_bytes]).ljust(8) for content in contents.values()],
    )


def _predict_language(model: LanguageModel) -> Column:
    return sliced_udf(model.predict, "lang_pred string, margin double")(sanitize_text())


def identify_language(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``margin``, ``score`` (0 to 1, increasing with the margin) and ``rejected`` to each row.

    The prediction uses the full ``text`` and no other column, and ties go to the more common language. A text that is
    null or has no letters is labelled ``und`` with score 0 and rejected, as is every text if the model has no
    languages. Duplicate rows are preserved, and input columns with the same names are overwritten.
    """
    margin = col("margin.margin")
    columns = {
        "lang_pred": col("margin.lang_pred"),
        "margin": margin,
        "score": 1 - exp(-margin / _CONFIDENT_MARGIN),
    }
    return docs.withColumn("margin", _predict_language(model)).withColumns(
        {**columns, "rejected": margin < min_margin}
    )


def drop_rejected(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the rows that :func:`identify_language` does not reject, with their columns unchanged."""
    return docs.filter(_predict_language(model)["margin"] >= min_margin)
