import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows
from wakeline.llm import packing, queries
from wakeline.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_sizes,
)


def optimal_bin_count(sizes, capacity):
    """Return the optimal bin count using bitmask DP, minimizing (bin count, last bin's fill) for each subset."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        previous_states = [
            (*best[subset ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if subset >> item & 1
        ]
        best.append(
            min(
                (n, fill + size) if fill + size <= capacity else (n + 1, size)
                for n, fill, size in previous_states
            )
        )
    return best[-1][0]


def count_gapless_sequences(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def expected_pieces(tokenizer, rows):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 2048)):
            yield doc_id, piece, start, len(ids[start : start + 2048]), zlib.crc32(
                ids[start : start + 2048]
            )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.integers(1, 40), max_size=10)
    | st.lists(st.integers(8, 20), min_size=6, max_size=11)
)
def test_bin_completion_is_optimal(sizes):
    bins = pack_sizes(sizes, 40, steps=10**6)
    assert sorted(sum(bins, [])) == sorted(sizes) and all(
        sum(items) <= 40 for items in bins
    )
    assert len(bins) == optimal_bin_count(sizes, 40)


def test_search_beats_best_fit_and_falls_back_at_step_limit():
    sizes = [44, 44, 24, 24, 22, 21, 17, 8, 8, 6, 6, 40, 36, 35, 33, 32] * 20
    assert (
        len(pack_sizes(sizes[:32], 100, steps=10**5))
        == 8
        < len(best_fit_decreasing(sizes[:32], 100))
    )
    # The search hits its step limit before finding the optimum of 80 bins.
    assert (
        len(pack_sizes(sizes, 100, steps=10**5))
        <= 81
        < len(best_fit_decreasing(sizes, 100))
    )
    assert pack_sizes(sizes, 100, steps=5) == best_fit_decreasing(sizes, 100)


def test_query_packs_reference_token_ids_into_fewest_sequences(
    spark, sample_dir, word_vocabulary
):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    assert_same_rows(
        [row[:5] for row in rows], expected_pieces(word_vocabulary[1], docs)
    )
    assert count_gapless_sequences(rows, 2048) == bin_count_lower_bound(
        [row.length for row in rows], 2048
    )


def test_handles_edge_case_rows_and_documents_at_capacity(spark, word_vocabulary):
    docs = [*EDGE_CASE_ROWS, (1, "a " * 2047), (2, "a " * 2048)]
    rows = queries.pack_documents(documents(spark, docs)).collect()
    assert_same_rows(
        [row[:5] for row in rows], expected_pieces(word_vocabulary[1], docs)
    )
    assert count_gapless_sequences(rows, 2048)


def test_distributes_duplicate_rows_across_pools_and_preserves_columns(spark):
    pieces = add_conflicting_columns(
        spark.range(1200).selectExpr("IF(id % 3 = 0, 4L, 3L) AS length")
    )
    rows = packing.pack(pieces, capacity=10, pool_size=120).collect()
    assert (
        len(rows) == 1200
        and count_gapless_sequences(rows, 10) == 400
        and {row.rank for row in rows} == {"extra"}
    )
    with pytest.raises(ValueError, match="from 1 to 3"):
        packing.pack(pieces, capacity=3)


def test_text_arrow_batches_stay_small_during_packing(spark):
    def measure_batch_bytes(batches):
        for batch in batches:
            yield pa.record_batch({"length": [1], "batch_bytes": [batch.nbytes]})

    texts_df = spark.range(0, 2000, numPartitions=1).selectExpr(
        "concat(id, repeat(' word', 2000)) AS text"
    )
    packed_df = packing.pack(
        texts_df.mapInArrow(measure_batch_bytes, "length long, batch_bytes long")
    )
    batch_sizes = [row.batch_bytes for row in packed_df.collect()]
    assert sum(batch_sizes) > 20_000_000 and max(batch_sizes) < 4 << 20
