"""Document keys, and helpers that join per-document results back to the source rows.

A document is identified by its ``doc_id`` and the digest of its text, so rows with a duplicate or null id remain
distinct as long as their texts differ. Rows that match on both are copies of the same document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from wakeline.operators.joins import balanced_join
from wakeline.session import materialize_with_metrics

DOCUMENT_KEY = ("doc_id", "digest")


def text_bytes() -> Column:
    """Cast ``text`` to binary, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def digest() -> Column:
    """Return the SHA-256 digest of ``text`` as 32 bytes."""
    return unhex(sha2(text_bytes(), 256)).alias("digest")


def _join_document_rows(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    lookup_df, metrics = materialize_with_metrics(
        lookup_df, repeated=count_if(col("copies") > 1)
    )
    joined_df = balanced_join(
        docs.select("doc_id", digest(), struct("*").alias("row")),
        lookup_df,
        DOCUMENT_KEY,
        how,
    )
    if not metrics["repeated"]:
        return joined_df
    has_duplicates = (col("copies") > 1).eqNullSafe(True)
    return joined_df.filter(~has_duplicates).unionByName(
        joined_df.filter(has_duplicates).dropDuplicates(list(DOCUMENT_KEY))
    )


def fetch_rows(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Join each document in ``selected_df`` to one of its rows in ``docs``, added as the struct column ``row``.

    ``selected_df`` has one row per document, with its ``DOCUMENT_KEY`` and number of ``copies``. Only documents with
    multiple copies are deduplicated; which copy supplies the other columns is unspecified.
    """
    return _join_document_rows(docs, selected_df, "inner")


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one unchanged row for each document marked ``kept``.

    ``decisions`` must meet the same requirements as ``selected_df`` in :func:`fetch_rows`. Only documents with rows
    to drop are joined. As long as their keys fit within the broadcast limit, no text is shuffled.
    """
    removals_df = decisions.filter(~col("kept") | (col("copies") > 1))
    removals_df = removals_df.select(
        *DOCUMENT_KEY, when(col("kept"), col("copies")).otherwise(0).alias("copies")
    )
    return (
        _join_document_rows(docs, removals_df, "left")
        .filter(~col("copies").eqNullSafe(0))
        .select("row.*")
    )
