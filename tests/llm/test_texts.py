import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wakeline.llm.texts import NON_BLANK, split_words, iter_text_slices


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab\0é\u00a0 \t\x0b\x1c", max_size=40),
        min_size=1,
        max_size=6,
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:], NON_BLANK)
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert (words.offsets[1:] - words.offsets[:-1]).tolist() == list(map(len, expected))
    expected_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert (
        len(set(expected_words))
        == len(set(hashes))
        == len(set(zip(expected_words, hashes)))
    )


def test_slices_preserve_text_boundaries_and_order():
    texts = ["a" * size for size in (3, 50, 0, 4, 4, 4, 9)] + [None]
    slices = [
        batch["text"].to_pylist()
        for batch in iter_text_slices([pa.record_batch({"text": texts})], limit=10)
    ]
    assert sum(slices, []) == texts and len(slices) > 2
    assert all(
        sum(len(text or "") for text in text_slice[:-1]) < 10 for text_slice in slices
    )
