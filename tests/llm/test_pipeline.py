import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import CONFLICTING_COLUMNS, read_table_rows


def write_corpus_dir(
    tmp_path, sample_dir: str, docs: list[dict], labels: list[dict]
) -> str:
    for name, rows in (("documents", docs), ("labels", labels)):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        schema = pa.schema(
            [
                *schema,
                *(pa.field(column, pa.string()) for column in CONFLICTING_COLUMNS),
            ]
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_applies_every_stage_and_keeps_clean_documents(spark, sample_dir, tmp_path):
    docs = read_table_rows(sample_dir, "documents")
    labels = read_table_rows(sample_dir, "labels")
    high_quality_ids = {row["doc_id"] for row in labels if row["quality"] == 1}
    low_quality_ids = {row["doc_id"] for row in labels if row["quality"] == 0}
    source_words = [
        doc["text"].split()
        for doc in docs
        if doc["doc_id"] in high_quality_ids and doc["n_chars"] > 1500
    ]
    # Build synthetic texts by reversing the words of high-quality ones, so they match no other document.
    unique_texts = [
        " ".join(words[::-1][start::2]) for start, words in zip((0, 1), source_words)
    ]
    injected_texts = {
        5000: unique_texts[0],
        5001: unique_texts[0],
        5002: unique_texts[1],
        5003: unique_texts[1] + " the end",
        5004: None,
        5005: "1 2 3",
    }
    injected_docs = [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]

    pieces = corpus_pipeline.run(
        spark,
        write_corpus_dir(
            tmp_path, sample_dir, docs + injected_docs + injected_docs, labels
        ),
    ).collect()
    output_ids = [row.doc_id for row in pieces if row.piece == 0]
    assert sorted(doc_id for doc_id in output_ids if doc_id in injected_texts) == [
        5001,
        5002,
    ]
    assert len(low_quality_ids & set(output_ids)) < 0.1 * len(low_quality_ids) and len(
        high_quality_ids & set(output_ids)
    ) > 0.75 * len(high_quality_ids)


def test_empty_corpus_produces_empty_output(spark, sample_dir, tmp_path):
    assert not corpus_pipeline.run(
        spark, write_corpus_dir(tmp_path, sample_dir, [], [])
    ).collect()
