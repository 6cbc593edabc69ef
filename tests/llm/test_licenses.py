import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from wakeline.llm import licenses, queries
from wakeline.llm.license_templates import TEMPLATES, LicenseTemplate
from wakeline.llm.texts import ALPHANUMERIC, split_words

INDEX = licenses.LicenseIndex(TEMPLATES, min_coverage=0.75)
SYMBOL_LISTS = st.lists(st.integers(1, 3), min_size=1, max_size=12)


def matches(text: str) -> list[tuple]:
    results = INDEX.scan(pa.array(["before", text, "after"]))[1].as_py()
    return [
        (
            match["license"],
            match["coverage"],
            text[match["span_start"] : match["span_end"]],
        )
        for match in results
    ]


@settings(deadline=None)
@given(st.text("abc", min_size=15, max_size=15), st.text("abc "), st.text("abc "))
def test_common_15_letter_substring_yields_shared_fingerprint(
    substring, prefix, suffix
):
    fingerprints, text_indices, _ = licenses.winnow(
        split_words(pa.array([substring, prefix + substring + suffix]), ALPHANUMERIC)
    )
    assert set(fingerprints[text_indices == 0]) & set(fingerprints[text_indices == 1])


@settings(deadline=None)
@given(SYMBOL_LISTS, SYMBOL_LISTS)
def test_wide_band_matches_full_alignment(template, text):
    scores = np.zeros((len(template) + 1, len(text) + 1), int)
    for row, column in np.ndindex(len(template), len(text)):
        diagonal_score = scores[row, column] + (
            2 if template[row] == text[column] else -1
        )
        scores[row + 1, column + 1] = max(
            0, diagonal_score, scores[row, column + 1] - 1, scores[row + 1, column] - 1
        )
    assert (
        licenses.align(np.array(template), np.array(text), shift=0, band=12).score
        == scores.max()
    )


def test_each_template_matches_only_its_license_with_correct_span():
    for template in TEMPLATES:
        uppercased = re.sub("[{}]", "", template.wording).upper().rstrip("./")
        license_text = "\n# ".join(
            textwrap.wrap(uppercased, 40, break_long_words=False)
        )
        assert matches(
            f"é😀 {generate_text(1, 50)}. {license_text}. {generate_text(2, 50)}"
        ) == [(template.license, 1.0, license_text)]


def test_edited_text_has_partial_coverage_and_fragments_do_not_match():
    words = TEMPLATES[0].wording.split()
    [(name, coverage, span)] = matches(
        " ".join([*words[:40], *words[50:90], generate_text(3, 6), *words[90:]])
    )
    assert (
        name == "MIT"
        and 0.9 < coverage < 0.96
        and span.startswith("Permission")
        and span.endswith("SOFTWARE")
    )
    assert not matches(" ".join(words[:70]))
    assert not matches(
        "Released under the new license. All rights matter. Licensed under the Apache License, v. 1.1"
    )


def test_repeated_and_different_notices_are_all_reported():
    results = matches("All rights reserved. " * 100 + "Released under the MIT License.")
    assert [name for name, *_ in results] == ["All-Rights-Reserved"] * 100 + ["MIT"]


def test_rejects_template_below_minimum_length():
    with pytest.raises(ValueError, match="at least 15"):
        licenses.LicenseIndex([LicenseTemplate("MIT", "notice", "MIT License")], 0.75)


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    rows = licenses.scan(
        documents(
            spark, [*EDGE_CASE_ROWS, (1, EDGE_CASE_ROWS[4][1] + " all rights reserved")]
        )
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and [
        row.doc_id for row in rows if row.licenses != []
    ] == [1]
    assert not licenses.scan(documents(spark, [])).collect()


def test_query_flags_exactly_the_documents_with_a_notice(spark, sample_dir):
    rows = queries.license_matches(spark, sample_dir).collect()
    docs = read_table_rows(sample_dir, "documents")
    ids_with_notice = {
        doc["doc_id"]
        for doc in docs
        if re.search("(?i)(licensed|released) under|rights reserved", doc["text"])
    }
    assert {row.doc_id for row in rows} == {doc["doc_id"] for doc in docs}
    assert (
        ids_with_notice
        and {row.doc_id for row in rows if row.license} == ids_with_notice
    )
