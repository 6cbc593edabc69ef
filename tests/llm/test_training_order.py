import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from wakeline.llm.feistel import FeistelPermutation
from wakeline.llm.training_order import read_layout, read_sequences, write_shards

# The end-of-document token ID is outside the vocabulary, so it cannot occur inside a document.
END = 60_000
ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, generate_text(doc_id, 5 * doc_id)) for doc_id in range(60)),
]


@settings(deadline=None)
@given(st.integers(0, 3000), st.text(max_size=4))
def test_permutation_is_bijective_and_invertible(size, key):
    permutation = FeistelPermutation(size, key)
    slots = permutation.slots(np.arange(size))
    assert sorted(slots) == list(range(size)) == permutation.indexes(slots).tolist()


def test_permutations_are_uncorrelated_across_keys_and_check_bounds():
    indexes = np.arange(20_000)
    orders = [
        indexes,
        *(FeistelPermutation(10**13, key).slots(indexes) for key in "ab"),
    ]
    assert np.abs(np.corrcoef(orders) - np.eye(3)).max() < 0.03
    with pytest.raises(IndexError):
        FeistelPermutation(5, "a").slots([5])


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory, byte_vocabulary):
    path = tmp_path_factory.mktemp("order") / "shards"
    index_df = write_shards(
        documents(spark, ROWS),
        byte_vocabulary[0],
        str(path),
        "key",
        END,
        128,
        shard_sequences=500,
    )
    return path, index_df.orderBy("slot").collect()


def test_unshuffling_recovers_every_document(written, byte_vocabulary):
    path, index = written
    tokens, doc_ids = [], []
    for row, ids in sorted(
        zip(index, read_sequences(str(path)), strict=True),
        key=lambda pair: pair[0].sequence,
    ):
        doc_ids += row.doc_ids[bool(tokens and tokens[-1] != END) :]
        tokens += ids[: row.n_tokens].tolist()
        assert (ids[row.n_tokens :] == END).all()
    tokenized_docs = np.split(tokens, np.flatnonzero(np.equal(tokens, END)) + 1)[:-1]
    texts = [
        byte_vocabulary[1].decode(doc[:-1].tolist(), skip_special_tokens=False)
        for doc in tokenized_docs
    ]
    expected = [(doc_id, text or "") for doc_id, text in ROWS]
    assert sorted(zip(doc_ids, texts, strict=True), key=repr) == sorted(
        expected, key=repr
    )


def test_shards_have_fixed_stride_and_reads_resume_from_any_slot(written):
    path, index = written
    shards = [file.read_bytes() for file in sorted(path.glob("shard-*"))]
    assert (
        [row.slot for row in index]
        == list(range(len(index)))
        != [row.sequence for row in index]
    )
    assert {len(shard) for shard in shards[:-1]} == {
        500 * read_layout(str(path)).stride
    }
    assert all(
        zlib.crc32(shards[row.shard][row.byte_offset :][:256]) == row.crc32
        for row in index
    )
    for slot in (1, 500, 777, len(index)):
        assert list(map(zlib.crc32, read_sequences(str(path), slot))) == [
            row.crc32 for row in index[slot:]
        ]


def test_order_is_independent_of_partitioning_and_shard_size(
    spark, written, byte_vocabulary, tmp_path
):
    index_df = write_shards(
        documents(spark, ROWS[::-1], 5),
        byte_vocabulary[0],
        f"{tmp_path}/a b",
        "key",
        END,
        128,
    )
    assert [row.crc32 for row in index_df.orderBy("slot").collect()] == [
        row.crc32 for row in written[1]
    ]


def test_empty_input_writes_no_shards_and_existing_directory_is_rejected(
    spark, byte_vocabulary, tmp_path
):
    args = documents(spark, []), byte_vocabulary[0], f"{tmp_path}/none", "key", END
    assert not write_shards(*args).collect() and not list(
        read_sequences(f"{tmp_path}/none")
    )
    with pytest.raises(FileExistsError):
        write_shards(*args)
