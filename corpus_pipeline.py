"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last filter ``docs``
and leave every column unchanged. The first stage drops null and empty texts, the third removes duplicate rows, and
every stage returns an empty result for empty input.
"""

import gc

from pyspark.sql import DataFrame, SparkSession

from wakeline.llm import exact_dedup, jaccard, language, quality, queries, tables
from wakeline.session import new_workspace_path
from wakeline.sources.tables import write_table


def _trigger_spark_cleanup(spark: SparkSession) -> None:
    """Free earlier stages' shuffle files and broadcasts, which Spark keeps until their plans are garbage collected."""
    gc.collect()
    spark._jvm.System.gc()


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with no letters or an ambiguous language (two ``lang`` models compress them almost equally well)."""
    _trigger_spark_cleanup(spark)
    return language.drop_rejected(docs, language.fit(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels table. Keep all rows if it has no labels."""
    _trigger_spark_cleanup(spark)
    return quality.drop_low_quality(
        docs, quality.fit(docs, tables.labels(spark, sf_dir))
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    _trigger_spark_cleanup(spark)
    return exact_dedup.drop_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of near-duplicates (Jaccard >= 0.8 on five-word shingles)."""
    _trigger_spark_cleanup(spark)
    return jaccard.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents into pieces and pack them into sequences of at most 2,048 tokens."""
    _trigger_spark_cleanup(spark)
    return queries.pack_documents(docs)


STAGES = [
    ("language_id", keep_clear_language),
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written to the shared workspace and read back."""
    docs = tables.documents(spark, sf_dir)
    workspace = new_workspace_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{workspace}/{name}")
    return docs
