"""Compute a lossless, compact representation of the word shingles shared between documents.

Shingles that occur in exactly the same documents form an equivalence *class*, identified by a ``signature`` and with
the shingle count as its ``weight``. A copied passage becomes one class regardless of length, and unshared shingles are
dropped. The intersection size of two documents is the total weight of their common classes.

Prefix filtering (:mod:`~wakeline.llm.prefixes`) first prunes sets that cannot be similar to any other. Their incidental
matches would otherwise account for most classes, and the class count per document would grow with the corpus.

The remaining shingles are shuffled in packets, at eight bytes per shingle. Each shingle is emitted once per input slice
with its *holder*, the set of documents in that slice that contain it, so frequent shingles do not become hot keys.
Shingles are compared by hashes of at least 48 bits, and whole sets by a 64-bit fingerprint, the ``node``.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    isnull,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.llm.arrays import (
    GOLDEN,
    to_binary_column,
    to_ragged_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    row_sums,
    runs,
)
from wakeline.llm.documents import DOCUMENT_KEY, digest
from wakeline.llm.prefixes import (
    extract_prefixes,
    find_shared_tags,
    find_candidate_docs,
)
from wakeline.llm.texts import (
    NON_BLANK,
    slice_bounds,
    small_batch_settings,
    split_words,
    iter_text_slices,
    sanitize_text,
)
from wakeline.operators.joins import prepare_join
from wakeline.session import new_workspace_path, get_shuffle_partitions
from wakeline.sources.tables import write_table

_SLICE_BYTES = 3 << 20
# Hashing makes many passes over its arrays, which fit in the CPU cache at this size.
_HASHING_BYTES = 128 << 10
_TEXT_BYTES_PER_BUCKET = 24 << 20
_SHINGLES_PER_BUCKET = 1 << 20
# A posting packs the shingle hash into the high bits and the holder's index within its page into the low bits.
_PAGE_BITS = 16

_LONG = pa.int64()
_DOCUMENT = {
    "doc_id": _LONG,
    "digest": pa.binary(),
    "node": _LONG,
    "size": _LONG,
    "missing": _LONG,
}
_SCREENED = pa.schema({"bucket": pa.int32(), **_DOCUMENT, "packet": pa.binary()})
_ROSTER = {"holder": _LONG, "node": _LONG, "size": _LONG}
_SENT = pa.schema(
    {"bucket": _LONG, **_ROSTER, "postings": pa.binary(), "spreads": pa.binary()}
)
_GATHERED = pa.schema(
    {**_ROSTER, "signature": _LONG, "frequency": _LONG, "weight": _LONG}
)


class ShingledCorpus(NamedTuple):
    """Each row's key, ``node`` and set ``size``; and each candidate node's ``size`` and ``classes``, rarest first."""

    documents: DataFrame
    sets: DataFrame


def _rows(schema: pa.Schema, **columns) -> pa.Table:
    """Build a table in a schema shared by several row types, filling omitted columns with nulls."""
    num_rows = len(next(iter(columns.values())))
    return pa.table(
        [
            columns[f.name] if f.name in columns else pa.nulls(num_rows, f.type)
            for f in schema
        ],
        schema=schema,
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, including duplicates, and the shingle count per text."""
    words = split_words(pc.ascii_lower(texts), NON_BLANK)
    lengths = np.diff(words.offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    rolling_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.maximum(lengths + padding - width + 1, 0)
    return (
        mix64(
            rolling_hashes[
                concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
            ]
        ),
        counts,
    )


def _build_inverted_index(
    hashes: np.ndarray, text: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and a ragged array of the indices of the texts containing each."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts, counts = runs(hashes)
    pairs = np.sort(lengths_to_row_indices(counts) << 32 | text[order])
    pairs = pairs[runs(pairs)[0]]
    return hashes[starts], pairs & 0xFFFFFFFF, lengths_to_offsets(runs(pairs >> 32)[1])


def _build_packets(
    shingles: np.ndarray,
    holder: np.ndarray,
    spread: np.ndarray,
    first: int,
    num_buckets: int,
) -> Iterator:
    page_ids = holder >> _PAGE_BITS
    for page in range(page_ids.max(initial=-1) + 1):
        page_rows = np.flatnonzero(page_ids == page)
        bucket = ((shingles[page_rows] >> 32) * num_buckets >> 32).view(np.int64)
        offsets = lengths_to_offsets(runs(bucket)[1])
        postings = shingles[page_rows] << _PAGE_BITS | holder[page_rows].astype(
            np.uint16
        )
        yield _rows(
            _SENT,
            bucket=bucket[offsets[:-1]],
            holder=np.full(len(offsets) - 1, first + (page << _PAGE_BITS)),
            postings=to_binary_column(postings, offsets),
            spreads=to_binary_column(
                np.minimum(spread[page_rows], 255).astype(np.uint8), offsets
            ),
        )


def _map_slice(
    batch: pa.RecordBatch, width: int, first: int, num_buckets: int
) -> tuple[list[pa.Table], int]:
    """Return a slice's membership and packet tables, and its holder count. Holder ids start at ``first``.

    Each document is a singleton holder. The membership tables list these and the members of multi-document holders.
    """
    hashes, counts = _hash_shingles(batch["text"], width)
    shingles, doc_idx, offsets = _build_inverted_index(
        hashes, lengths_to_row_indices(counts)
    )
    doc_freq = np.diff(offsets)
    node = np.zeros(len(batch), np.int64)
    size = np.bincount(doc_idx, minlength=len(batch))
    np.add.at(node, doc_idx, np.repeat(shingles.view(np.int64), doc_freq))

    shared = np.flatnonzero(doc_freq > 1)
    doc_set_hashes = row_sums(
        mix64(doc_idx[concat_ranges(offsets[shared], doc_freq[shared])]),
        lengths_to_offsets(doc_freq[shared]),
    )
    _, unique_idx, group_ids = np.unique(
        doc_set_hashes, return_index=True, return_inverse=True
    )
    holder = doc_idx[offsets[:-1]]
    holder[shared] = len(batch) + group_ids
    members = doc_idx[
        concat_ranges(offsets[shared[unique_idx]], doc_freq[shared[unique_idx]])
    ]

    def build_membership(holder_idx: np.ndarray, **columns) -> pa.Table:
        return _rows(
            _SENT,
            bucket=(mix64(first + holder_idx) % num_buckets).view(np.int64),
            holder=first + holder_idx,
            **columns
        )

    singletons = build_membership(np.arange(len(batch)), node=node, size=size)
    groups = build_membership(
        len(batch) + lengths_to_row_indices(doc_freq[shared[unique_idx]]),
        node=node[members],
        size=size[members],
    )
    return [
        singletons,
        groups,
        *_build_packets(shingles, holder, doc_freq, first, num_buckets),
    ], len(batch) + len(unique_idx)


def _reduce_bucket(bucket: pa.Table) -> pa.Table:
    """Reduce a bucket's packets to one row per class and holder, passing its membership rows through."""
    is_packet = bucket["postings"].is_valid()
    packets = bucket.filter(is_packet)
    membership = bucket.select(list(_ROSTER)).filter(pc.invert(is_packet))
    postings = to_ragged_bytes(packets["postings"].combine_chunks())[0].view(np.uint64)
    doc_freqs, offsets = to_ragged_bytes(packets["spreads"].combine_chunks())
    order = np.argsort(postings)
    starts, counts = runs(postings[order] >> _PAGE_BITS)
    frequency = row_sums(doc_freqs[order].astype(np.int64), lengths_to_offsets(counts))

    starts, counts, frequency = (
        values[frequency > 1] for values in (starts, counts, frequency)
    )
    shared = order[concat_ranges(starts, counts)]
    bounds = lengths_to_offsets(counts)
    holder = np.repeat(packets["holder"].to_numpy(), np.diff(offsets))[
        shared
    ] + postings[shared].astype(np.uint16)
    signature, unique_idx, weight = np.unique(
        row_sums(mix64(holder), bounds), return_index=True, return_counts=True
    )
    class_idx = lengths_to_row_indices(counts[unique_idx])
    classes = _rows(
        _GATHERED,
        holder=holder[concat_ranges(bounds[unique_idx], counts[unique_idx])],
        signature=signature.view(np.int64)[class_idx],
        frequency=frequency[unique_idx][class_idx],
        weight=weight[class_idx],
    )
    return pa.concat_tables(
        [
            _rows(_GATHERED, **dict(zip(membership.column_names, membership.columns))),
            classes,
        ]
    )


def _shuffle_and_reduce(
    sent: DataFrame,
    reducer: Callable[[pa.Table], pa.Table],
    schema: pa.Schema,
    stage_name: str,
) -> DataFrame:
    """Repartition by ``bucket``, apply ``reducer`` to each bucket and write the result to the workspace."""
    spark = sent.sparkSession
    partitioned = sent.withColumn("bucket", col("bucket").cast("int")).repartitionById(
        get_shuffle_partitions(spark), "bucket"
    )
    reduced = partitioned.groupBy("bucket").applyInArrow(
        reducer, from_arrow_schema(schema)
    )
    with small_batch_settings(spark):
        return write_table(reduced, new_workspace_path(spark, stage_name))


def _with_text_digest(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", digest(), sanitize_text())


def _find_candidate_docs(
    docs: DataFrame, width: int, threshold_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key, ``node`` and ``size``, and one ``doc_id`` per node that passes the prefix filter."""
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = num_partitions * (
        text_bytes // (num_partitions * _TEXT_BYTES_PER_BUCKET) + 1
    )

    def map_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            texts = batch["text"]
            parts = [
                _hash_shingles(texts.slice(*bounds), width)
                for bounds in slice_bounds(texts, _HASHING_BYTES)
            ]
            sets, packets = extract_prefixes(
                *map(np.concatenate, zip(*parts)), threshold_percent, num_buckets
            )
            bucket = (
                mix64(batch["doc_id"].fill_null(0).to_numpy() ^ sets["node"])
                % num_buckets
            ).astype(np.int32)
            documents = _rows(
                _SCREENED,
                bucket=bucket,
                doc_id=batch["doc_id"],
                digest=batch["digest"],
                **sets
            )
            yield from pa.concat_tables(
                [documents, _rows(_SCREENED, **packets)]
            ).to_batches()

    def reduce_prefixes(bucket: pa.Table) -> pa.Table:
        documents = bucket.filter(bucket["packet"].is_null()).cast(_SCREENED)
        return pa.concat_tables(
            [
                documents,
                _rows(_SCREENED, **find_shared_tags(bucket["packet"], num_partitions)),
            ]
        )

    reduced = _shuffle_and_reduce(
        _with_text_digest(docs).mapInArrow(map_prefixes, from_arrow_schema(_SCREENED)),
        reduce_prefixes,
        _SCREENED,
        "prefixes",
    )
    documents = reduced.where(isnotnull("node"))
    packets = reduced.where(isnull("node")).select("bucket", "packet")
    return documents.select(*DOCUMENT_KEY, "node", "size"), find_candidate_docs(
        documents, packets
    )


def _build_shingle_classes(docs: DataFrame, width: int, num_buckets: int) -> DataFrame:
    def map_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_holder_id = TaskContext.get().partitionId() << 36
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            tables, num_holders = _map_slice(batch, width, next_holder_id, num_buckets)
            next_holder_id += num_holders
            yield from pa.concat_tables(tables).to_batches()

    # Sort so that a retried task assigns the same holder ids regardless of input order.
    mapped = (
        _with_text_digest(docs)
        .sortWithinPartitions(*DOCUMENT_KEY)
        .mapInArrow(map_shingles, from_arrow_schema(_SENT))
    )
    reduced = _shuffle_and_reduce(mapped, _reduce_bucket, _GATHERED, "shingles")

    weights = reduced.where(isnotnull("weight")).groupBy(
        "holder", "frequency", "signature"
    )
    membership = reduced.where(isnotnull("node"))
    node_classes = weights.agg(F.sum("weight").alias("weight")).join(
        membership.select("holder", "node", "size"), "holder"
    )
    classes = sort_array(collect_set(struct("frequency", "signature", "weight")))
    return node_classes.groupBy("node", "size").agg(classes.alias("classes"))


def build_shingles(docs: DataFrame, width: int, percent: int) -> ShingledCorpus:
    """Split each full ``text`` into ``width``-word shingles and build classes for sets that may be ``percent`` similar."""
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    docs = docs.select(col("doc_id").cast("long"), "text")
    documents, candidate_ids = _find_candidate_docs(docs, width, percent)
    join_candidates = prepare_join(candidate_ids, ["doc_id"])
    num_shingles = (
        join_candidates(documents, "left_semi").agg(F.sum("size")).first()[0] or 0
    )
    num_buckets = max(
        num_shingles // _SHINGLES_PER_BUCKET + 1,
        get_shuffle_partitions(docs.sparkSession),
    )
    return ShingledCorpus(
        documents,
        _build_shingle_classes(join_candidates(docs, "left_semi"), width, num_buckets),
    )
