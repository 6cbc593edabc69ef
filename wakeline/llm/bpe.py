"""Byte-pair encoding and decoding in batched NumPy merge rounds.

The symbols of many distinct words are stored in one flat array. Each round looks up pair ranks by binary search over
the sorted pair keys and merges the lowest-ranked pair of every word at once. Token ids match the ``tokenizers``
library without added special tokens, and are stored as binary columns of little-endian unsigned 32-bit integers.

All operators here work row by row without a shuffle. Null text is treated as empty and produces no ids, duplicate
rows are preserved, and an output column overwrites any input column with the same name.
"""

import json
import os
from functools import cached_property, reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from wakeline.llm.arrays import (
    GOLDEN,
    to_binary_column,
    to_ragged_bytes,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    runs,
)
from wakeline.llm.texts import sliced_udf, sanitize_text

ID_TYPE = np.dtype("<u4")
ENCODING_SLICE_BYTES = 1 << 20

# Pre-tokenizer patterns for the two supported vocabulary types: one keeps the text as is, the other normalizes it.
_VERBATIM_WORDS = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LOWERED_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
_LOWERING = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_ONE_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_NO_MERGE = np.iinfo(np.int32).max
# Most pairs consist of low token ids, which are the single bytes and the earliest merges.
_COMMON_IDS = 1024
_REMEMBERED_BYTES = 32 << 20
_SLOT_BITS, _KEY_WORDS = 20, 3
_FIRST_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode mapping: visible characters map to themselves, the rest to U+0100 onwards."""
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


def _get_pretokenizer_pattern(config: dict) -> str:
    """Return the pre-tokenizer regex. Raise ValueError for settings where ids would differ from ``tokenizers``."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        unsupported_options.append(
            not regex.fullmatch(r"<[|/]?\w+\|?>", token["content"])
        )
    if model["type"] == "BPE" and not any(unsupported_options):
        match config["normalizer"], pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
            case None, [
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
            ]:
                return _VERBATIM_WORDS
            case {"normalizers": normalizers}, [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ] if (
                normalizers == _LOWERING and pattern == _LOWERED_WORDS
            ):
                return pattern
    raise ValueError("only plain byte-level BPE vocabularies are supported")


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * GOLDEN >> 64 - _SLOT_BITS).view(np.int64)


class MergeTable:
    """BPE merge rules, built from rows of (left id, right id, merged id) in rank order."""

    def __init__(self, merges: np.ndarray):
        keys = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(keys)
        # A sentinel larger than every key keeps binary search results in bounds.
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self.merged = merges[:, 2].astype(np.int32)

    def _search(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.ranks[indices], _NO_MERGE)

    @cached_property
    def _common_ranks(self) -> np.ndarray:
        return np.concatenate(
            [
                self._search(left << 32 | np.arange(_COMMON_IDS))
                for left in range(_COMMON_IDS)
            ]
        )

    @cached_property
    def _may_merge(self) -> np.ndarray:
        """A single-hash Bloom filter that skips the binary search for most pairs without a merge rule."""
        occupied = np.zeros(1 << _SLOT_BITS, dtype=bool)
        occupied[_slots(self.keys)] = True
        return occupied

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        left = symbols[positions].astype(np.int64)
        right = symbols[next_positions]
        ranks = self._common_ranks.take(left * _COMMON_IDS + right, mode="clip")
        rare_indices = np.flatnonzero(np.maximum(left, right) >= _COMMON_IDS)
        keys = left[rare_indices] << 32 | right[rare_indices]
        candidates = np.flatnonzero(self._may_merge[_slots(keys)])
        ranks[rare_indices] = _NO_MERGE
        ranks[rare_indices[candidates]] = self._search(keys[candidates])
        return np.where(
            (word_ids[positions] == word_ids[next_positions])
            & (positions != next_positions),
            ranks,
            _NO_MERGE,
        )

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.LargeListArray:
        """Apply merges to words, given as flat symbols and word lengths, until no mergeable pair remains."""
        word_ids = lengths_to_row_indices(lengths).astype(np.int32)
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, word_ids)
        finished = [(word_ids[:0], symbols[:0])]
        while len(symbols):
            starts, sizes = runs(word_ids)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            is_active = min_ranks != _NO_MERGE
            finished.append((word_ids[~is_active], symbols[~is_active]))

            positions = np.flatnonzero((ranks == min_ranks) & is_active)
            # When occurrences of a pair overlap, as in "aaaa", merge every other one.
            positions = positions[
                concat_ranges(0, runs(positions - np.arange(len(positions)))[1]) % 2
                == 0
            ]
            symbols[positions] = self.merged[ranks[positions]]
            is_active[positions + 1] = False
            ranks[positions] = ranks[positions - 1] = -1
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            word_ids = word_ids[remaining]
            ranks = ranks[remaining]
            stale_positions = np.flatnonzero(ranks < 0)
            ranks[stale_positions] = self._ranks_at(stale_positions, symbols, word_ids)

        word_ids, symbols = map(np.concatenate, zip(*finished))
        offsets = lengths_to_offsets(np.bincount(word_ids, minlength=len(lengths)))
        return pa.LargeListArray.from_arrays(
            offsets, symbols[np.argsort(word_ids, kind="stable")]
        )


def _concat_lists(lists: pa.LargeListArray, offsets: np.ndarray) -> pa.LargeListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.LargeListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where text can be split without breaking a word.

    Splits fall before a space or newline that follows a visible character, or a comma or period that follows a letter.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    # UTF-8 lead byte C3 covers accented Latin letters, plus the multiplication and division signs excluded here.
    is_accented = (
        (np.roll(prev_bytes, 1) == 0xC3)
        & (prev_bytes >= 0x80)
        & (prev_bytes | 0x20 != 0xB7)
    )
    is_letter = ((prev_bytes | 0x20) - ord("a") < 26) | is_accented
    is_visible = (prev_bytes - ord("!") <= ord("~") - ord("!")) | is_accented
    is_space = (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    is_punct = (next_bytes == ord(",")) | (next_bytes == ord("."))
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = is_visible & is_space | is_letter & is_punct
    is_boundary[text_offsets] = True
    # A single newline is not part of the following word.
    is_boundary[1:-1] |= (
        is_boundary[:-2]
        & (prev_bytes == ord("\n"))
        & (((next_bytes | 0x20) - ord("a") < 26) | (next_bytes == 0xC3))
    )
    return np.flatnonzero(is_boundary)


class _ChunkCache:
    """A direct-mapped cache of token ids for recent chunks, with constant-time lookup.

    Each slot holds a chunk's key (its bytes and length) and its *span* in ``ids`` (start offset in the high 32 bits,
    token count in the low 32). On a collision the older entry is evicted. Chunks too long for a key get no slot.
    """

    def __init__(self):
        self._slots = np.zeros((1 << _SLOT_BITS, _KEY_WORDS + 1), np.uint64)
        self.ids = np.empty(
            _REMEMBERED_BYTES // ID_TYPE.itemsize + ENCODING_SLICE_BYTES, ID_TYPE
        )
        self.used = 0

    @staticmethod
    def keys(data: np.ndarray, chunk_offsets: np.ndarray) -> np.ndarray:
        """Build the cache keys as a matrix with one column per chunk."""
        words = sliding_uint64(data)
        starts = chunk_offsets[:-1]
        lengths = np.diff(chunk_offsets)
        keys = np.zeros((_KEY_WORDS, len(starts)), np.uint64)
        for index, key_row in enumerate(keys):
            selected = np.flatnonzero(lengths > 8 * index) if index else slice(None)
            key_row[selected] = words[starts[selected] + 8 * index] & _FIRST_BYTES.take(
                lengths[selected] - 8 * index, mode="clip"
            )
        keys[-1] |= (
            np.where(lengths < 8 * _KEY_WORDS, lengths, 0xFF).view(np.uint64) << 56
        )
        return keys

    @staticmethod
    def _places(keys: np.ndarray) -> np.ndarray:
        return _slots(
            reduce(lambda acc, word: (acc ^ acc >> 29) * GOLDEN + word, keys[::-1])
        )

    def recall(self, keys: np.ndarray) -> np.ndarray:
        """Return the span for each key, or 0 on a cache miss."""
        entries = self._slots.take(self._places(keys), axis=0).T
        return entries[-1].view(np.int64) * reduce(
            np.logical_and, map(np.equal, entries, keys)
        )

    def remember(self, keys: np.ndarray, ids: pa.LargeListArray) -> np.ndarray:
        """Cache the token ids of distinct chunks and return their spans."""
        offsets = self.used + ids.offsets.to_numpy()
        if offsets[-1] > len(self.ids):
            self.ids = np.resize(self.ids, offsets[-1])
        self.ids[self.used : offsets[-1]], self.used = (
            ids.flatten().to_numpy(),
            offsets[-1],
        )
        spans = offsets[:-1] << 32 | np.diff(offsets)
        cacheable = np.flatnonzero(keys[-1] >> 56 != 0xFF)
        slots, first_indices = np.unique(
            self._places(keys)[cacheable], return_index=True
        )
        self._slots[slots] = np.column_stack([*keys, spans.view(np.uint64)])[
            cacheable[first_indices]
        ]
        return spans


class BytePairCodec:
    """A byte-level BPE codec loaded from ``tokenizer.json``. It is a few megabytes and is serialized with tasks."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_bytes())
        self._pattern = regex.compile(_get_pretokenizer_pattern(config))
        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        word_suffix = config["model"]["end_of_word_suffix"] or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = (
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        )
        self._merges = MergeTable(np.fromiter(merges, (np.int64, 3)))
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocab[char + word_suffix] for char in alphabet], np.int32
        )

        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_pattern = (
            "|".join(map(regex.escape, sorted(self.special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        self._special = regex.compile(f"({special_pattern})")
        self._unusual = regex.compile(r"[<ɐ-\U0010ffff]")

        self.size = max(chain(vocab.values(), self.special_ids.values())) + 1
        token_bytes = [b""] * self.size
        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        for token, token_id in vocab.items():
            token_text = (
                token.removesuffix(word_suffix) + " "
                if word_suffix and token.endswith(word_suffix)
                else token
            )
            token_bytes[token_id] = token_text.translate(byte_decoder).encode(
                "latin-1", "replace"
            )
        for token, token_id in self.special_ids.items():
            token_bytes[token_id] = token.encode()
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._memory = None

    def __getstate__(self) -> dict:
        return {**vars(self), "_memory": None}

    def _words(self, chunk: str) -> list[str]:
        if not self._unusual.search(chunk):
            return self._pattern.findall(chunk.lower() if self._normalizer else chunk)
        # Unicode versions differ outside the Latin range, so fall back to the vocabulary's own pre-tokenizer.
        words = []
        for part in self._special.split(chunk):
            if part in self.special_ids:
                words.append(part)
            else:
                part = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    part[start:end]
                    for _, (start, end) in self._splitter.pre_tokenize_str(part)
                ]
        return words

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        special_idx = (
            pc.index_in(words, pa.array(self.special_ids.keys(), pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        data, offsets = to_ragged_bytes(pc.if_else(special_idx >= 0, " ", words))
        symbols = self._inner_ids[data]
        last_idx = offsets[1:] - 1
        symbols[last_idx] = self._final_ids[data[last_idx]]
        symbols[last_idx[special_idx >= 0]] = np.fromiter(
            self.special_ids.values(), np.int32
        )[special_idx[special_idx >= 0]]
        return self._merges.apply(symbols, np.diff(offsets))

    def _encode_new_chunks(self, chunks: pa.Array) -> pa.LargeListArray:
        is_word = pc.match_substring_regex(chunks, _ONE_LATIN_WORD).to_numpy(
            zero_copy_only=False
        )
        single_words = chunks.filter(is_word)
        single_words = (
            pc.utf8_lower(pc.ascii_ltrim(single_words, " "))
            if self._normalizer
            else single_words
        )
        split_chunks = pa.array(
            [self._words(chunk) for chunk in chunks.filter(~is_word).to_pylist()],
            pa.list_(pa.string()),
        )
        split_words = split_chunks.values.dictionary_encode()
        ids = self._encode_words(
            pa.concat_arrays([single_words, split_words.dictionary])
        )
        split_ids = _concat_lists(
            ids[len(single_words) :].take(split_words.indices), split_chunks.offsets
        )
        input_order = (
            np.where(
                is_word, np.cumsum(is_word), len(single_words) + np.cumsum(~is_word)
            )
            - 1
        )
        return pa.concat_arrays([ids[: len(single_words)], split_ids]).take(input_order)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a ragged array of token ids, returned as (ids, offsets).

        Texts are split into chunks at word boundaries. Each distinct chunk is encoded once and cached for later calls,
        within a fixed memory budget.
        """
        data, text_offsets = to_ragged_bytes(texts)
        chunk_offsets = _find_chunk_boundaries(data, text_offsets)
        if (
            self._memory is None
            or self._memory.used * ID_TYPE.itemsize > _REMEMBERED_BYTES
        ):
            self._memory = _ChunkCache()
        keys = self._memory.keys(data, chunk_offsets)
        spans = self._memory.recall(keys)

        cache_misses = np.flatnonzero(spans == 0)
        new_chunks = (
            to_binary_column(data, chunk_offsets).take(cache_misses).dictionary_encode()
        )
        dict_indices = new_chunks.indices.to_numpy()
        unique_indices = np.zeros(len(new_chunks.dictionary), np.int64)
        unique_indices[dict_indices] = cache_misses
        new_ids = self._encode_new_chunks(new_chunks.dictionary.cast(pa.string()))
        spans[cache_misses] = self._memory.remember(keys[:, unique_indices], new_ids)[
            dict_indices
        ]

        counts = spans & 0xFFFFFFFF
        return (
            self._memory.ids.take(concat_ranges(spans >> 32, counts)),
            lengths_to_offsets(counts)[np.searchsorted(chunk_offsets, text_offsets)],
        )

    def encode_terminated(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as in :meth:`encode`, appending ``end_id`` to each."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode a ragged array of token ids into texts.

        End-of-word suffixes become spaces, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        data, byte_offsets = to_ragged_bytes(
            self._spellings.take(pa.array(ids, mask=ids >= self.size))
        )
        texts = to_binary_column(data, byte_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize the full ``text`` of each row into an ``ids`` column."""
    encode_udf = sliced_udf(
        lambda texts: to_binary_column(*codec.encode(texts)),
        "binary",
        ENCODING_SLICE_BYTES,
    )
    return docs.withColumn("ids", encode_udf(sanitize_text()))


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column. Null ids decode to an empty string."""

    def decode_batch(column: pa.Array) -> pa.Array:
        data, offsets = to_ragged_bytes(column)
        return codec.decode(data.view(ID_TYPE), offsets // ID_TYPE.itemsize)

    return df.withColumn("decoded", sliced_udf(decode_batch, "string")("ids"))


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Run the equivalent of :func:`encode` followed by :func:`decode` in one Python worker instead of two."""

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids, offsets = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [to_binary_column(ids, offsets), codec.decode(ids, offsets)],
            ["ids", "decoded"],
        )

    result_df = docs.withColumn(
        "ids",
        sliced_udf(
            round_trip_batch, "ids binary, decoded string", ENCODING_SLICE_BYTES
        )(sanitize_text()),
    )
    return result_df.withColumns({"ids": col("ids.ids"), "decoded": col("ids.decoded")})
