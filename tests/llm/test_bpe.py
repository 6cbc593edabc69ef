import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_table_rows
from tests.support import assert_same_rows
from wakeline.llm import bpe, queries

FRAGMENTS = [
    *" \n\t,.'<|>aAsé×ÉΣİ1²\u0301\u00a0\u0085\x1c😀",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|startoftext|>",
]


def assert_matches_reference_tokenizer(vocabulary, texts: list[str]) -> None:
    codec, tokenizer = vocabulary
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    for text, actual_ids in zip(texts, np.split(ids, offsets[1:-1])):
        assert (
            actual_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        ), repr(text[:80])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=8)
)
def test_encode_matches_reference_tokenizer(byte_vocabulary, word_vocabulary, texts):
    assert_matches_reference_tokenizer(byte_vocabulary, texts)
    assert_matches_reference_tokenizer(word_vocabulary, texts)


def test_encodes_latin_characters_and_very_long_words(byte_vocabulary, word_vocabulary):
    texts = [
        f"a{char}b {char}{char}, 1{char}  {char}.\n{char} "
        for char in map(chr, range(0x400))
    ]
    texts += [
        "a" * 100_001,
        " " * 5001,
        "=" * 999,
        "".join(random.Random(0).choices("etaoinshr", k=5000)),
    ]
    assert_matches_reference_tokenizer(byte_vocabulary, texts)
    assert_matches_reference_tokenizer(word_vocabulary, texts)


def test_token_ids_do_not_depend_on_cache_state(byte_vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 100)
    for text in ("one two three four five six seven", "two one", "two one eight"):
        assert_matches_reference_tokenizer(byte_vocabulary, [text])


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decode_matches_reference_tokenizer(byte_vocabulary, ids):
    codec, tokenizer = byte_vocabulary
    decoded = codec.decode(np.array(ids, bpe.ID_TYPE), np.array([0, len(ids)]))
    assert decoded.to_pylist() == [tokenizer.decode(ids, skip_special_tokens=False)]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(Path(bpe.vocabulary_path(queries.BYTE_VOCABULARY)).read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BytePairCodec(str(tmp_path / "other.json"))


def test_round_trips_edge_case_rows(spark, byte_vocabulary):
    codec, _ = byte_vocabulary
    decoded_df = bpe.decode(bpe.encode(documents(spark, EDGE_CASE_ROWS), codec), codec)
    assert_same_rows(
        decoded_df.select("doc_id", "decoded"),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )
    assert not bpe.encode_and_decode(documents(spark, []), codec).collect()
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert bpe.encode_and_decode(invalid_utf8_df, codec).first().decoded == "a\ufffdb"


def test_query_digests_match_reference_tokenizer(spark, sample_dir, byte_vocabulary):
    expected = []
    for doc in read_table_rows(sample_dir, "documents"):
        ids = np.array(
            byte_vocabulary[1].encode(doc["text"], add_special_tokens=False).ids, "<u4"
        )
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (ids.tobytes(), doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_same_rows(queries.token_round_trip(spark, sample_dir), expected)


def test_cached_word_is_not_merged_again_at_line_start(monkeypatch):
    def spy_apply(table, symbols, lengths):
        symbol_counts.append(len(symbols))
        return original_apply(table, symbols, lengths)

    codec = bpe.BytePairCodec(bpe.vocabulary_path(queries.BYTE_VOCABULARY))
    codec.encode(pa.array(["Corridor", "runway\n"]))
    symbol_counts = []
    original_apply = bpe.MergeTable.apply
    monkeypatch.setattr(bpe.MergeTable, "apply", spy_apply)
    codec.encode(pa.array(["runway\nCorridor"]))
    assert sum(symbol_counts) == 0


def test_distinguishes_chunks_that_differ_only_in_suffix(
    byte_vocabulary, word_vocabulary
):
    texts = [
        char * length + suffix
        for char in "a\0"
        for length in range(40)
        for suffix in ("", "b", "\0", "\x17")
    ]
    for _ in range(2):
        assert_matches_reference_tokenizer(byte_vocabulary, texts)
        assert_matches_reference_tokenizer(word_vocabulary, texts)
