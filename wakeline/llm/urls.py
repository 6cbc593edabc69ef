"""Filter URLs by rules, falling back to a likelihood ratio of character language models when no rule matches.

One Markov model is trained on the URLs that the rules allow and another on those they block. A URL's evidence is the
difference of its per-byte log likelihoods, calibrated to a probability by logistic regression on held-out URLs.
"""

import string
from collections.abc import Iterator, Sequence
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    exp,
    isnotnull,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
)

from wakeline.llm.markov import MarkovModel, ngrams_by_order
from wakeline.llm.network import sigmoid
from wakeline.llm.texts import sliced_udf, iter_text_slices, sanitize_text
from wakeline.operators.joins import balanced_join
from wakeline.session import materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_CALIBRATION_EVERY = 5
_SLICE_BYTES = 256 << 10


class UrlRule(NamedTuple):
    """An allow or block rule matching a lower-case host, including its subdomains, and a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


class _ModelPair(NamedTuple):
    accepted: MarkovModel
    rejected: MarkovModel

    @classmethod
    def of(cls, counts: pa.Table) -> "_ModelPair":
        return cls(
            *(
                MarkovModel(counts["gram"].to_numpy(), counts[name].to_numpy())
                for name in cls._fields
            )
        )

    def evidence(self, urls: pa.Array) -> pa.Array:
        return pa.array(
            self.rejected.log_likelihood(urls) - self.accepted.log_likelihood(urls)
        )


class UrlModel(NamedTuple):
    """The two Markov models and the coefficients that map their log-likelihood ratio to the log odds of blocking.

    Models too large to serialize with tasks are stored as a DataFrame of n-gram counts.
    """

    markov: _ModelPair | DataFrame
    slope: float = 1.0
    intercept: float = 0.0


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, and the ``rule`` and ``verdict`` of the longest matching rule.

    The host follows the first ``://`` and is ASCII-lowercased; host and path are empty for a null URL or one
    without ``://``. Block rules take precedence among rules of equal length. Rule and verdict are null if none matches.
    """
    url = sanitize_text("url")
    host = translate(
        regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed = pages.withColumns(
        {"host": host, "path": regexp_extract(url, _HOST_AND_PATH, 2)}
    )

    matches = [lit(None).cast("struct<name: string, verdict: string>")]
    for rule in sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    ):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        rule_struct = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        matches.append(when(is_match, rule_struct))
    with_rules = parsed.withColumn("rule", coalesce(*matches))
    return with_rules.withColumns(
        {"rule": col("rule.name"), "verdict": col("rule.verdict")}
    )


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, _SLICE_BYTES):
        for blocked in (False, True):
            by_order, _ = ngrams_by_order(
                batch["text"].filter(pc.equal(batch["blocked"], blocked))
            )
            ngrams, counts = np.unique(
                np.concatenate(list(by_order)), return_counts=True
            )
            yield pa.record_batch(
                [ngrams, counts * (not blocked), counts * blocked],
                ["gram", "accepted", "rejected"],
            )


def _extract_block_contexts(block: pa.Table) -> pa.Table:
    by_order, _ = ngrams_by_order(block["_url"].combine_chunks())
    contexts = pc.unique(np.concatenate(list(by_order)) >> 8)
    return pa.table(
        {"block": pa.repeat(block["block"][0], len(contexts)), "context": contexts}
    )


def _score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
    urls = block["_url"].combine_chunks()
    return pa.table({"_url": urls, "evidence": _ModelPair.of(counts).evidence(urls)})


def _score_urls_by_block(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute ``evidence`` per distinct ``_url``, joining each block of URLs to all n-gram counts for its contexts."""
    urls, metrics = materialize_with_metrics(
        urls.distinct(), size=F.sum(octet_length("_url"))
    )
    urls = urls.withColumn(
        "block", pmod(xxhash64("_url"), lit((metrics["size"] or 0) // _SLICE_BYTES + 1))
    )
    contexts = urls.groupBy("block").applyInArrow(
        _extract_block_contexts, "block long, context long"
    )
    block_counts = contexts.join(
        counts.withColumn("context", shiftright("gram", 8)).hint("merge"), "context"
    )
    cogrouped = urls.groupBy("block").cogroup(
        block_counts.drop("context").groupBy("block")
    )
    return cogrouped.applyInArrow(_score_block, "_url string, evidence double")


def _with_markov_score(
    df: DataFrame, markov: _ModelPair | DataFrame, url: str, name: str
) -> DataFrame:
    if isinstance(markov, _ModelPair):
        return df.withColumn(
            name,
            sliced_udf(markov.evidence, "double", _SLICE_BYTES)(sanitize_text(url)),
        )
    keyed = df.withColumn("_url", sanitize_text(url)).drop(name)
    scores = _score_urls_by_block(keyed.select("_url"), markov).withColumnRenamed(
        "evidence", name
    )
    return balanced_join(keyed, scores, ["_url"]).drop("_url")


def _fit_logistic_regression(
    evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit slope and intercept by damped Newton steps on the log loss, with weak L2 regularization towards (1, 0)."""
    design = np.column_stack([evidence, np.ones(len(evidence))])
    prior = np.array([1.0, 0.0])

    def loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + 0.005 * ((coefs - prior) ** 2).sum()
        )

    coefs = prior
    for _ in range(50):
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (weights * (probs - labels)) + 0.01 * (coefs - prior)
        step = np.linalg.solve(
            design.T * (weights * probs * (1 - probs)) @ design + 0.01 * np.eye(2),
            gradient,
        )
        coefs = min((coefs - step / 2**halvings for halvings in range(12)), key=loss)
    return coefs


def fit(examples: DataFrame, max_grams: int = 1 << 19) -> UrlModel:
    """Fit a model on every ``url`` with a non-null ``verdict``, using 80% for n-gram counts and 20% for calibration.

    N-grams seen at least twice are kept, so common strings get long contexts and rare ones back off to short ones.
    A model of up to ``max_grams`` n-grams, at under 64 bytes each, is serialized with tasks. A larger one remains a
    DataFrame and is joined to the URLs, with the same results.
    """
    labelled = examples.filter(isnotnull("verdict"))
    labelled = labelled.select(
        sanitize_text("url"), (col("verdict") == BLOCK).alias("blocked")
    )
    is_calibration = pmod(xxhash64("text"), lit(_CALIBRATION_EVERY)) == 0
    total_count = col("accepted") + col("rejected")
    counts = (
        labelled.filter(~is_calibration)
        .mapInArrow(_count_grams, "gram long, accepted long, rejected long")
        .groupBy("gram")
        .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        .filter(total_count > 1)
    )
    counts, metrics = materialize_with_metrics(counts, grams=count("*"))
    markov = (
        _ModelPair.of(counts.toArrow()) if metrics["grams"] <= max_grams else counts
    )

    # Per-byte evidence is bounded by a few hundred, so the collected histogram stays small for any number of URLs.
    scored = _with_markov_score(
        labelled.filter(is_calibration), markov, "text", "evidence"
    )
    histogram = (
        scored.withColumn("evidence", F.round("evidence", 2))
        .groupBy("evidence", "blocked")
        .count()
        .collect()
    )
    slope, intercept = _fit_logistic_regression(
        *np.array(sorted(histogram), dtype=float).reshape(-1, 3).T
    )
    return UrlModel(markov, float(slope), float(intercept))


def judge(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel | None = None
) -> DataFrame:
    """Run :func:`apply_rules` and add ``block_probability``, which determines the ``verdict`` when no rule matches.

    If ``model`` is omitted, one is fitted on the pages that match a rule. A probability of exactly 0.5, as with an
    empty training set, allows the URL. Null URLs are treated as empty strings. Duplicate rows are preserved,
    and output columns overwrite input columns of the same name.
    """
    with_rules = apply_rules(pages, rules)
    model = model or fit(with_rules)
    with_evidence = _with_markov_score(
        with_rules, model.markov, "url", "block_probability"
    )
    log_odds = model.slope * col("block_probability") + model.intercept
    scored = with_evidence.withColumn("block_probability", 1 / (1 + exp(-log_odds)))
    predicted_verdict = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", predicted_verdict))
