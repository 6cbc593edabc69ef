"""Detect license texts and notices in documents.

The templates' winnowed fingerprints are stored in an inverted index. When enough of a template's fingerprints occur in
a document at roughly the same shift, a banded alignment around that shift verifies the match. Case, ASCII punctuation
and line breaks are ignored, so comment markers and line wrapping do not affect matching.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from wakeline.llm.arrays import (
    GOLDEN,
    to_ragged_bytes,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from wakeline.llm.license_templates import TEMPLATES, LicenseTemplate
from wakeline.llm.texts import (
    ALPHANUMERIC,
    TokenizedTexts,
    sliced_udf,
    split_words,
    sanitize_text,
)

ALIGNMENT_BAND = 16

# Winnowing keeps the minimum hash per window of eight 8-byte n-grams, so any shared substring this long is detected.
_WINDOW_BYTES = 15
_SEPARATORS = bytes(byte for byte in range(256) if not ALPHANUMERIC[byte])
_MIN_CANDIDATE_FRACTION = 0.3
_REWARD, _PENALTY = 2, 1
_SPAN_FIELDS = {"span_start": pa.int64(), "span_end": pa.int64()}
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "form": pa.string(),
            "coverage": pa.float64(),
            **_SPAN_FIELDS,
        }
    )
)


def winnow(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the winnowed fingerprints, with each one's text index and starting word index within that text."""
    ngrams = sliding_uint64(
        np.frombuffer(words.data.tobytes().translate(None, _SEPARATORS), np.uint8)
    )
    min_hashes = ngrams * GOLDEN >> 32 << 32 | np.arange(len(ngrams), dtype=np.uint64)
    for shift in (1, 2, 4):
        min_hashes[:-shift] = np.minimum(min_hashes[:-shift], min_hashes[shift:])
    word_starts = lengths_to_offsets(words.ends - words.starts)
    bounds = word_starts[words.offsets]
    tail_lengths = np.minimum(np.diff(bounds), _WINDOW_BYTES - 1)
    min_hashes = np.delete(
        min_hashes, concat_ranges(bounds[1:] - tail_lengths, tail_lengths)
    )
    position = min_hashes[runs(min_hashes)[0]].view(np.int64) & 0xFFFFFFFF
    text_idx = np.searchsorted(bounds, position, "right") - 1
    return (
        ngrams[position],
        text_idx,
        np.searchsorted(word_starts, position, "right") - 1 - words.offsets[text_idx],
    )


class Alignment(NamedTuple):
    """A local alignment: its score, the matched template word indices, and the text's word range ``[start, end)``."""

    score: int
    matched: list[int]
    start: int
    end: int


def align(
    template: np.ndarray, text: np.ndarray, shift: int, band: int = ALIGNMENT_BAND
) -> Alignment:
    """Align two word sequences with banded Smith-Waterman, pairing word ``i`` only within ``band`` of ``i + shift``."""
    diagonals = np.arange(2 * band + 1)
    position = np.arange(len(template))[:, None] + shift - band + diagonals
    is_match = (
        (text.take(position, mode="clip") == template[:, None])
        & (position >= 0)
        & (position < len(text))
    )
    match_scores = np.where(is_match, _REWARD, -_PENALTY)
    gap_costs = _PENALTY * diagonals
    scores = np.zeros((len(template) + 1, len(diagonals) + 1), np.int64)
    for row, match_score in enumerate(match_scores):
        best = np.maximum(
            np.maximum(scores[row, :-1] + match_score, scores[row, 1:] - _PENALTY), 0
        )
        scores[row + 1, :-1] = np.maximum.accumulate(best + gap_costs) - gap_costs

    row, diagonal = divmod(int(scores.argmax()), scores.shape[1])
    matched, text_indices = [], []
    while scores[row, diagonal]:
        if (
            scores[row, diagonal]
            == scores[row - 1, diagonal] + match_scores[row - 1, diagonal]
        ):
            row -= 1
            if is_match[row, diagonal]:
                matched.append(row)
                text_indices.append(int(position[row, diagonal]))
        elif scores[row, diagonal] == scores[row - 1, diagonal + 1] - _PENALTY:
            row, diagonal = row - 1, diagonal + 1
        else:
            diagonal -= 1
    return Alignment(
        int(scores.max()),
        matched[::-1],
        min(text_indices, default=0),
        max(text_indices, default=-1) + 1,
    )


def _words(texts: pa.Array | Sequence[str]) -> TokenizedTexts:
    return split_words(pc.ascii_lower(pa.array(texts, pa.string())), ALPHANUMERIC)


def _required_word_indices(wording: str) -> set[int]:
    """Return the indices of the words enclosed in braces."""
    offsets = _words(re.split("[{}]", wording)).offsets
    return set(concat_ranges(offsets[1:-1:2], np.diff(offsets)[1::2]).tolist())


class LicenseIndex:
    """An inverted index from each fingerprint to the license templates and word positions where it occurs."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._templates = list(templates)
        self._min_coverage = min_coverage
        words = _words([template.wording for template in templates])
        self._words = np.split(words.hashes(), words.offsets[1:-1])
        self._required = [
            _required_word_indices(template.wording) for template in templates
        ]
        fingerprints, template_idx, word_idx = winnow(words)
        order = np.lexsort((template_idx, fingerprints))
        self._prints = fingerprints[order]
        self._template = template_idx[order]
        self._word = word_idx[order]
        num_distinct = np.bincount(
            self._template[runs(self._prints, self._template)[0]],
            minlength=len(templates),
        )
        if not num_distinct.all():
            raise ValueError(
                f"a template needs at least {_WINDOW_BYTES} letters or digits"
            )
        self._needed = np.ceil(_MIN_CANDIDATE_FRACTION * num_distinct)

    def _candidates(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield the text index, template index and sorted shifts for each pair that shares enough fingerprints."""
        fingerprints, text_idx, word_idx = winnow(words)
        indexed = np.flatnonzero(
            pc.is_in(fingerprints, pa.array(self._prints)).to_numpy(
                zero_copy_only=False
            )
        )
        left, right = (
            np.searchsorted(self._prints, fingerprints[indexed], side)
            for side in ("left", "right")
        )
        hit = np.repeat(indexed, right - left)
        posting = concat_ranges(left, right - left)
        text_idx = text_idx[hit]
        template_idx = self._template[posting]
        shift = word_idx[hit] - self._word[posting]
        order = np.lexsort((shift, template_idx, text_idx))
        starts, lengths = runs(text_idx[order], template_idx[order])
        is_candidate = lengths >= self._needed[template_idx[order[starts]]]
        for start, length in zip(starts[is_candidate], lengths[is_candidate]):
            yield text_idx[order[start]], template_idx[order[start]], shift[
                order[start : start + length]
            ]

    def _occurrences(
        self, template_idx: int, text: np.ndarray, shifts: np.ndarray
    ) -> Iterator[Alignment]:
        """Yield alignments from each band with enough fingerprints, masking aligned words to find repeated matches."""
        template = self._words[template_idx]
        text = text.copy()
        band_center = shifts[0] - 1
        support = np.searchsorted(shifts, shifts + ALIGNMENT_BAND, "right") - np.arange(
            len(shifts)
        )
        for shift in np.unique(shifts[support >= self._needed[template_idx]]):
            if shift <= band_center:
                continue
            band_center = shift + ALIGNMENT_BAND // 2
            while len(
                (alignment := align(template, text, band_center)).matched
            ) >= self._min_coverage * len(template):
                text[alignment.start : alignment.end] = 0
                if self._required[template_idx].issubset(alignment.matched):
                    yield alignment

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's matches ordered by position, keeping the highest-scoring one where matches overlap."""
        words = _words(texts)
        hits_by_text = defaultdict(list)
        hashes = np.split(words.hashes(), words.offsets[1:-1])
        for row, template_idx, shifts in self._candidates(words):
            hits_by_text[row] += [
                (template_idx, hit)
                for hit in self._occurrences(template_idx, hashes[row], shifts)
            ]

        results = [[] for _ in range(len(texts))]
        bounds = to_ragged_bytes(texts)[1]
        for row, hits in hits_by_text.items():
            char_offsets = lengths_to_offsets(
                words.data[bounds[row] : bounds[row + 1]] >> 6 != 0b10
            )
            covered = np.zeros(len(hashes[row]), dtype=bool)
            first_word = words.offsets[row]
            for template_idx, hit in sorted(
                hits, key=lambda pair: (-pair[1].score, len(self._words[pair[0]]))
            ):
                if not covered[hit.start : hit.end].any():
                    covered[hit.start : hit.end] = True
                    span = np.array(
                        [
                            words.starts[first_word + hit.start],
                            words.ends[first_word + hit.end - 1],
                        ]
                    )
                    name, form, _ = self._templates[template_idx]
                    coverage = len(hit.matched) / len(self._words[template_idx])
                    results[row].append(
                        (name, form, coverage, *char_offsets[span - bounds[row]])
                    )
            results[row].sort(key=lambda match: match[-1])
        return pa.array(results, _MATCHES_TYPE)


def scan(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Add a ``licenses`` column with every match in the full ``text``. Requires no shuffle.

    Each match has the template's ``license`` and ``form``, its ``coverage`` (the fraction of template words matched,
    at least ``min_coverage``), and the zero-based character range ``[span_start, span_end)``. Null or empty texts have
    no matches. Duplicate rows are preserved, and an existing ``licenses`` column is overwritten.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    index = LicenseIndex(templates, min_coverage)
    return docs.withColumn(
        "licenses",
        sliced_udf(index.scan, from_arrow_type(_MATCHES_TYPE))(sanitize_text()),
    )
