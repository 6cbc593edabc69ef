import zlib

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_unchanged,
    documents,
    generate_text,
    read_table_rows,
)
from wakeline.llm import language, queries

# Two synthetic languages.
SYLLABLES = {"ka": "ka to mi ru sen la bo", "zh": "zhu quo vej wix dyp ñø"}
TRAINING_ROWS = [
    (seed, generate_text(seed, 300, SYLLABLES[lang]), lang)
    for seed, lang in enumerate(["ka", "zh"] * 20 + ["ka"])
]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit(
        documents(
            spark,
            [*TRAINING_ROWS, *EDGE_CASE_ROWS, (800, None, "xx"), (801, "42", "xx")],
        )
    )


def test_held_out_documents_are_identified(spark, sample_dir):
    lang_by_id = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(sample_dir, "documents")
    }
    rows = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(lang_by_id) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == lang_by_id[row.doc_id] and not row.rejected
        for row in rows
        if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_handles_edge_case_rows(spark, model):
    rows = language.identify_language(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert model.languages == ["ka", "zh"] and len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
        elif len(row.text) > 100:
            assert row.lang_pred == "ka" and not row.rejected


def test_rejects_unknown_script_and_scores_full_text(spark, model):
    mixed_text = (
        generate_text(1, 30) + " " + generate_text(2, 400, SYLLABLES["zh"]).upper()
    )
    docs = documents(
        spark, [(1, "съешь же ещё этих мягких булок"), (2, mixed_text, "ka"), (3, None)]
    )
    cyrillic_row, mixed_row, _ = (
        language.identify_language(docs, model).orderBy("doc_id").collect()
    )
    assert (
        cyrillic_row.rejected
        and cyrillic_row.lang_pred == "ka"
        and mixed_row.lang_pred == "zh"
    )
    assert [
        row.doc_id
        for row in assert_columns_unchanged(language.drop_rejected(docs, model), docs)
    ] == [2]


def test_fit_handles_empty_input_and_enforces_max_languages(spark):
    empty_model = language.fit(documents(spark, []))
    assert {
        row.lang_pred
        for row in language.identify_language(
            documents(spark, TRAINING_ROWS), empty_model
        ).collect()
    } == {"und"}
    with pytest.raises(ValueError, match="more than 1 languages"):
        language.fit(documents(spark, TRAINING_ROWS), max_languages=1)
