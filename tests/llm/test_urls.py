import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import isnull

from tests.llm.corpora import generate_text, read_table_rows, add_conflicting_columns
from tests.support import assert_same_rows
from wakeline.llm import markov, queries, urls

# Synthetic URLs with their expected host, path and matching rule.
CASES = [
    (
        "https://A.Example.NET/en/x?q=/de/#y",
        "a.example.net",
        "/en/x",
        "example.net/en/",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/"),
    ("http://example.net?/en/", "example.net", "", None),
    ("http://internet/", "internet", "/", None),
    ("http://example.net:80/en/", "example.net:80", "/en/", None),
    ("x://org/fr/://example.com/de/", "org", "/fr/://example.com/de/", "org/fr/"),
    ("://É.example.com/de/\n1", "É.example.com", "/de/\n1", "example.com/de/"),
    ("http://a.org/" + "x" * 300_000, "a.org", "/" + "x" * 300_000, None),
    ("example.net/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
    (None, "", "", None),
]


def pages(spark, page_urls):
    return add_conflicting_columns(
        spark.createDataFrame(pa.table({"url": pa.array(page_urls, pa.string())}))
    )


def test_parses_edge_case_urls_and_matches_rules(spark):
    rows = urls.judge(
        pages(spark, [case[0] for case in CASES]), queries.URL_RULES
    ).collect()
    assert_same_rows([(row.url, row.host, row.path, row.rule) for row in rows], CASES)
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    for row in rows:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.block_probability > 0.5 else "allow"
        )


def test_markov_model_matches_witten_bell_reference():
    def extract_ngrams(text):
        padded = b"\xfe" * markov.ORDER + text.encode() + b"\xff"
        ends = range(markov.ORDER, len(padded))
        return [
            [
                (padded[end - order : end], padded[end])
                for order in range(markov.ORDER + 1)
            ]
            for end in ends
        ]

    train_texts = [generate_text(seed, 3) for seed in range(50)]
    transition_counts = defaultdict(Counter)
    for context, byte in (
        ngram
        for text in train_texts
        for ngrams in extract_ngrams(text)
        for ngram in ngrams
    ):
        transition_counts[context][byte] += 1
    packed_ngrams = np.concatenate(
        list(markov.ngrams_by_order(pa.array(train_texts))[0])
    )
    model = markov.MarkovModel(*np.unique(packed_ngrams, return_counts=True))

    def log_probability(ngrams):
        probability = 1 / 256
        for context, byte in ngrams:
            if counts := transition_counts[context]:
                probability = (counts[byte] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        return math.log(probability)

    test_texts = ["", "é?", train_texts[0], generate_text(99, 4)]
    expected = [
        np.mean(list(map(log_probability, extract_ngrams(text)))) for text in test_texts
    ]
    assert model.log_likelihood(pa.array(test_texts)) == pytest.approx(expected)


def test_model_generalizes_rules_to_unseen_hosts(spark):
    topics = {"bad": "bet win cash spin", "good": "read learn math book"}
    page_urls = [
        f"http://{label if seed % 4 else 'other'}.test/{generate_text(seed, 3, words).replace(' ', '-')}"
        for label, words in topics.items()
        for seed in range(300)
    ]
    rules = [urls.UrlRule("block", "bad.test"), urls.UrlRule("allow", "good.test")]
    unmatched = (
        urls.judge(pages(spark, page_urls), rules).filter(isnull("rule")).collect()
    )
    correct = [
        (row.verdict == "block")
        == any(word in row.path for word in topics["bad"].split())
        for row in unmatched
    ]
    assert len(unmatched) == 150 and all(correct)


def test_allows_all_urls_without_training_data(spark):
    assert not urls.judge(pages(spark, []), queries.URL_RULES).collect()
    row = urls.judge(pages(spark, ["http://a.test/"]), []).first()
    assert (row.verdict, row.block_probability) == ("allow", 0.5)


def test_query_classifies_every_page_and_model_agrees_with_rules(spark, sample_dir):
    rows = queries.classify_urls(spark, sample_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(
        page["page_id"] for page in read_table_rows(sample_dir, "pages")
    )
    assert (
        np.mean(
            [
                (row.block_probability - (row.verdict == "block")) ** 2
                for row in rows
                if row.rule
            ]
        )
        < 0.05
    )


def test_oversized_model_scores_without_dropping_ngrams(spark, monkeypatch):
    monkeypatch.setattr(urls, "_SLICE_BYTES", 2000)
    # Synthetic URLs, including duplicate, empty and null values.
    page_urls = [
        f"http://{host}.test/{generate_text(seed, 2)}"
        for host in ("bad", "good", "other")
        for seed in range(80)
    ]
    pages_df = pages(spark, [*page_urls, *page_urls[::7], "", None, None])
    rules = [urls.UrlRule("block", "bad.test"), urls.UrlRule("allow", "good.test")]
    actual_df = urls.judge(
        pages_df, rules, urls.fit(urls.apply_rules(pages_df, rules), max_grams=10)
    )
    assert_same_rows(actual_df, map(tuple, urls.judge(pages_df, rules).collect()))
