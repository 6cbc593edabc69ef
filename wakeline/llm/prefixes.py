"""Prefix filtering for near-duplicate detection, which prunes most shingle sets with no false negatives.

If two sets share ``n`` shingles, the ``k`` smallest of those are among the ``size - n + k`` smallest of each set,
called its *prefix*. A set with fewer than ``k`` prefix shingles in other prefixes therefore has no near duplicate.
Shingles and sets are shuffled as short hashes. Collisions can only increase a match count, so they never cause a set
to be pruned.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from wakeline.llm.arrays import (
    to_binary_column,
    to_ragged_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    row_sums,
    runs,
)
from wakeline.session import get_shuffle_partitions

# Extend the minimum prefix by one shingle for every this many shingles in the set.
_SHINGLES_PER_REQUIRED_MATCH = 10


def _required_prefix_matches(size: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the required prefix match count ``k``, capped at the set's minimum overlap with a near duplicate."""
    return np.minimum(
        size // _SHINGLES_PER_REQUIRED_MATCH + 2, _min_overlap(size, threshold_pct)
    )


def _min_overlap(size: np.ndarray, threshold_pct: int) -> np.ndarray:
    return -(-threshold_pct * size // 100)


def _partition_into_packets(
    keys: np.ndarray, values: np.ndarray, n_buckets: int
) -> dict:
    """Range-partition ``values`` into one binary packet per bucket. The 32-bit ``keys`` must be in ascending order."""
    bucket = (keys.astype(np.uint64) * n_buckets >> 32).astype(np.int32)
    starts, counts = runs(bucket)
    return {
        "bucket": bucket[starts],
        "packet": to_binary_column(values, lengths_to_offsets(counts)),
    }


def extract_prefixes(
    hashes: np.ndarray, counts: np.ndarray, threshold_pct: int, n_buckets: int
) -> tuple[dict, dict]:
    """Return per-set metadata columns and prefix packets for the ragged ``hashes``, sorting each set in place.

    The columns are the set's fingerprint (``node``), its ``size``, and the number of prefix matches still ``missing``
    after counting those within this batch. Each shingle is emitted once per batch, so frequent shingles do not
    become hot keys.
    """
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, dtype=bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    hashes = hashes[is_first[:-1]]
    offsets = offsets - np.searchsorted(np.flatnonzero(~is_first), offsets)
    fingerprints = row_sums(hashes, offsets)
    size = np.diff(offsets)

    min_overlap = _min_overlap(size, threshold_pct)
    prefix_lengths = size - min_overlap + _required_prefix_matches(size, threshold_pct)
    prefixes = mix64(hashes[concat_ranges(offsets[:-1], prefix_lengths)])
    order = np.argsort(prefixes)
    prefixes = prefixes[order]
    set_indices = lengths_to_row_indices(prefix_lengths)[order]
    starts, frequencies = runs(prefixes)
    local_matches = np.bincount(
        set_indices[np.repeat(frequencies > 1, frequencies)], minlength=len(size)
    )
    # Set tags are always odd. Zero marks a shingle whose sets have already counted it as a local match.
    tags = (fingerprints[set_indices[starts]].astype(np.uint32) | 1) * (
        frequencies == 1
    )
    # Use the smallest possible near duplicate, since it requires the fewest prefix matches.
    sets = {
        "node": fingerprints.view(np.int64),
        "size": size,
        "missing": _required_prefix_matches(min_overlap, threshold_pct) - local_matches,
    }
    return sets, _partition_into_packets(
        prefixes[starts] >> 32, prefixes[starts] << 32 | tags, n_buckets
    )


def find_shared_tags(packets: pa.ChunkedArray, n_buckets: int) -> dict:
    """Convert one bucket's prefix packets into packets that list each set's tag once per shared shingle."""
    postings = np.sort(to_ragged_bytes(packets.combine_chunks())[0].view(np.uint64))
    same_shingle = np.zeros(len(postings) + 1, dtype=bool)
    same_shingle[1:-1] = (postings[1:] ^ postings[:-1]) < 1 << 32
    tags = postings[same_shingle[1:] | same_shingle[:-1]].astype(np.uint32)
    tags = np.sort(tags[tags > 0])
    return _partition_into_packets(tags, tags, n_buckets)


def _count_tags(bucket: pa.Table) -> pa.Table:
    tags, counts = np.unique(
        to_ragged_bytes(bucket["packet"].combine_chunks())[0].view(np.uint32),
        return_counts=True,
    )
    return pa.table({"tag": tags.astype(np.int64), "found": counts})


def find_candidate_docs(sets: DataFrame, packets: DataFrame) -> DataFrame:
    """Return one ``doc_id`` per distinct set with at least ``missing`` matches in :func:`find_shared_tags` output."""
    by_bucket = packets.repartition(
        get_shuffle_partitions(packets.sparkSession), "bucket"
    ).groupBy("bucket")
    by_fingerprint = sets.filter(col("size") > 0).groupBy("node")
    return (
        by_fingerprint.agg(
            F.min("doc_id").alias("doc_id"), F.min("missing").alias("missing")
        )
        .withColumn("tag", col("node").bitwiseAND(0xFFFFFFFF).bitwiseOR(1))
        .join(
            by_bucket.applyInArrow(_count_tags, "tag long, found long"), "tag", "left"
        )
        .filter(coalesce("found", lit(0)) >= col("missing"))
        .select("doc_id")
        .distinct()
    )
