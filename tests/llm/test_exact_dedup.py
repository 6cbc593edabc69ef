import hashlib
import itertools
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_unchanged,
    run_corpus_sql,
    documents,
)
from tests.support import assert_same_rows
from wakeline.llm import exact_dedup, queries, queries_sql


def brute_force_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, hashlib.sha256(text.encode()).digest(), ids[0], len(
                ids
            ), rank == 0


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, queries_sql.EXACT_DUPLICATE_GROUPS)
    assert_same_rows(queries.exact_duplicate_groups(spark, sample_dir), expected)


@pytest.mark.usefixtures("without_broadcasts")
def test_distinct_short_texts_are_not_merged_under_skew(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_BUCKETS", 3)
    texts = [
        "".join(letters)
        for length in range(7)
        for letters in itertools.product("aé", repeat=length)
    ]
    rows = list(enumerate([*texts, *texts[::5], *["aaéaaéa"] * 300, "a ", "a\0", "A"]))
    assert_same_rows(
        exact_dedup.find_duplicate_groups(documents(spark, rows), block_bytes=2),
        brute_force_duplicate_groups(rows),
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, EDGE_CASE_ROWS[4][1]),
        (2, EDGE_CASE_ROWS[4][1] + "."),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = documents(spark, rows)
    expected = list(brute_force_duplicate_groups(rows))
    assert_same_rows(exact_dedup.find_duplicate_groups(docs), expected)
    deduplicated = assert_columns_unchanged(
        exact_dedup.drop_duplicates(docs, block_bytes=1 << 20), docs
    )
    digests = [
        (row.doc_id, hashlib.sha256((row.text or "").encode()).digest())
        for row in deduplicated
    ]
    assert_same_rows(digests, [row[:2] for row in expected if row[-1]])


def test_empty_table_has_no_groups(spark):
    assert not exact_dedup.find_duplicate_groups(documents(spark, [])).collect()
