import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_unchanged,
    run_corpus_sql,
    documents,
    generate_text,
)
from tests.support import assert_same_rows
from wakeline.llm import jaccard, prefixes, queries, queries_sql, shingles
from wakeline.llm.rtree import CountTree, Points
from wakeline.operators.graph import connected_components


def build_shingle_set(text):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


def is_similar(left, right):
    return bool(left) and 100 * len(left & right) >= 80 * (
        len(left) + len(right) - len(left & right)
    )


def brute_force_components(rows):
    shingle_sets = [build_shingle_set(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for left, right in itertools.combinations(range(len(rows)), 2):
        if components[left] is not components[right] and is_similar(
            shingle_sets[left], shingle_sets[right]
        ):
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    for (doc_id, _), members, shingle_set in zip(rows, components, shingle_sets):
        yield doc_id, len(shingle_set), min(
            {rows[member][0] for member in members} - {None}, default=None
        )


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def make_borderline_corpus() -> list[tuple]:
    """Build clusters straddling the threshold, a transitive chain, and documents that share only a long passage."""
    rng, texts = random.Random(0), []
    for cluster in range(4):
        for _ in range(45):
            words = generate_text(cluster, 60 + 30 * cluster).split()
            for _ in range(rng.randint(1, 3)):
                words[rng.randrange(0, len(words), 7)] = rng.choice("xyz")
            texts.append(" ".join(words))
    texts += [make_numbered_words(4 * step, 4 * step + 50) for step in range(30)]
    texts += [
        f"{generate_text(50, 90)} {generate_text(seed, rng.randint(8, 25))}"
        for seed in range(100, 160)
    ]
    texts += texts[::9]
    rng.shuffle(texts)
    return list(enumerate(texts))


def compute_components(docs):
    return jaccard.assign_components(docs).select(
        "doc_id", "n_shingles", "component_id"
    )


def test_count_tree_finds_exactly_the_pairs_within_bound():
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 12, (1500, 4))
    points = Points(
        counts,
        counts.sum(axis=1) + 1,
        rng.integers(0, 3, 1500),
        rng.integers(0, 5, 1500),
    )
    overlap = np.minimum(counts[:, None], counts).sum(axis=2)
    is_candidate = 100 * overlap >= 70 * (points.size[:, None] + points.size - overlap)
    is_candidate &= (points.cell[:, None] == points.cell) & (
        points.component[:, None] != points.component
    )
    actual = [
        pair
        for probes, matches, _ in CountTree(points).search(points, 70)
        for pair in zip(probes, matches)
    ]
    assert actual and sorted(actual) == list(zip(*np.nonzero(is_candidate)))


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, queries_sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


@pytest.fixture
def tiny_tiles(monkeypatch):
    """Lower the size limits to exercise the large-corpus code paths: many slices, many tiles and quick passes."""
    monkeypatch.setattr(shingles, "_SLICE_BYTES", 5000)
    monkeypatch.setattr(jaccard, "TILE", 8)
    monkeypatch.setattr(jaccard, "_FEW_OUTSIDERS", 2)


@pytest.mark.usefixtures("tiny_tiles", "without_broadcasts")
def test_components_match_brute_force_with_oversized_blocks(spark):
    rows = make_borderline_corpus()
    expected = list(brute_force_components(rows))
    assert 10 < len({component for *_, component in expected}) < len(rows) / 2
    assert_same_rows(compute_components(documents(spark, rows)), expected)


@pytest.mark.usefixtures("tiny_tiles")
def test_similar_pairs_of_distinct_sets_are_listed_once(spark):
    rows = make_borderline_corpus()
    id_by_set = {build_shingle_set(text): doc_id for doc_id, text in reversed(rows)}
    pairs = (pair for pair in itertools.combinations(id_by_set, 2) if is_similar(*pair))
    expected = [
        (*sorted((id_by_set[a], id_by_set[b])), len(a & b), len(a | b))
        for a, b in pairs
    ]
    assert_same_rows(jaccard.find_similar_pairs(documents(spark, rows)), expected)


@pytest.mark.usefixtures("tiny_tiles")
def test_each_edge_is_passed_to_connected_components_once(spark, monkeypatch):
    def spy_connected_components(edges):
        edges_per_pass.append({frozenset(edge) for edge in edges.collect()})
        return connected_components(edges)

    edges_per_pass = []
    rows = make_borderline_corpus()
    monkeypatch.setattr(jaccard, "connected_components", spy_connected_components)
    assert_same_rows(
        compute_components(documents(spark, rows)), list(brute_force_components(rows))
    )
    assert len(edges_per_pass) > 1 and sum(map(len, edges_per_pass)) == len(
        set().union(*edges_per_pass)
    )


def test_shared_template_scales_linearly(spark, monkeypatch):
    def spy_cells(*args):
        cells = original_cells(*args)
        row_counts.append(cells.count())
        return cells

    row_counts, original_cells = [], jaccard._cells
    monkeypatch.setattr(jaccard, "_cells", spy_cells)
    # No two templated texts are similar, but those built on the first template are similar to the template itself.
    templated_texts = [
        f"{generate_text(i % 2, 100)} {make_numbered_words(20 * i, 20 * i + 20)}"
        for i in range(6000)
    ]
    actual = compute_components(
        documents(spark, enumerate([*templated_texts, generate_text(0, 100)]))
    ).collect()
    assert all(
        row.component_id == (row.doc_id if row.doc_id % 2 else 0) for row in actual
    )
    assert 0 < sum(row_counts) < 2 * len(actual)


def test_handles_edge_case_rows_and_exact_threshold(spark):
    at_threshold = [
        make_numbered_words(0, 12),
        make_numbered_words(0, 14),
        make_numbered_words(100, 183),
        make_numbered_words(100, 204),
    ]
    short_texts = [
        "One\tTWO",
        "one two\n",
        "two one",
        "one two one",
        "É",
        "é",
        "a\u00a0b",
        "a b",
    ]
    short_texts += ["x " * 4, "x " * 5, "x " * 99]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                *at_threshold,
                *short_texts,
                EDGE_CASE_ROWS[4][1][50_000:],
                EDGE_CASE_ROWS[8][1],
                "",
            ]
        ),
    ]
    expected = list(brute_force_components(rows))
    assert {(1, 10, 0), (3, 100, 3)} <= set(expected)
    assert_same_rows(compute_components(documents(spark, rows)), expected)


def test_keeps_one_row_per_component(spark):
    docs = documents(
        spark,
        [
            (7, "a b"),
            (7, "a b"),
            (8, "A  B"),
            (None, "a b"),
            (7, "c"),
            (1, None),
            (2, None),
        ],
    )
    deduplicated = assert_columns_unchanged(jaccard.drop_near_duplicates(docs), docs)
    assert_same_rows(
        [row[:2] for row in deduplicated], [(7, "a b"), (7, "c"), (1, None), (2, None)]
    )


def test_low_overlap_sets_are_pruned_before_indexing(spark, monkeypatch):
    def spy_index(corpus, percent):
        indexed_counts.append(corpus.sets.count())
        return original_index(corpus, percent)

    indexed_counts = []
    original_index = jaccard._index
    monkeypatch.setattr(jaccard, "_index", spy_index)
    # Consecutive texts overlap by seven words.
    texts = [make_numbered_words(200 * i, 200 * i + 207) for i in range(300)] + [
        make_numbered_words(1, 207)
    ]
    expected = [(i, 203, i) for i in range(300)] + [(300, 202, 0)]
    assert_same_rows(compute_components(documents(spark, enumerate(texts))), expected)
    assert indexed_counts == [2]


@pytest.mark.parametrize("percent", [1, 30, 80, 100])
def test_prefix_filter_keeps_pairs_sharing_only_highest_hashes(percent):
    for size in range(1, 130):
        all_hashes = np.sort(
            np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
        )
        pair = all_hashes, all_hashes[size * (100 - percent) // 100 :]
        extracted = [
            prefixes.extract_prefixes(
                hashes.copy(), np.array([len(hashes)]), percent, 1
            )
            for hashes in pair
        ]
        shared = prefixes.find_shared_tags(
            pa.chunked_array([packets["packet"] for _, packets in extracted]), 1
        )
        tags = np.frombuffer(shared["packet"][0].as_py(), np.uint32)
        for sets, _ in extracted:
            assert (
                np.count_nonzero(tags == sets["node"].astype(np.uint32) | 1)
                >= sets["missing"][0]
                > 0
            )
