"""Readers for the corpus tables. Small corpora are partitioned across all cores because per-row work is expensive."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.tables import read_spread


def _read_parquet_balanced(spark: SparkSession, path: str) -> DataFrame:
    return read_spread(spark, path, spark.read.parquet(path).schema)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, whose columns include ``doc_id``, ``text`` and the declared ``lang``."""
    return _read_parquet_balanced(spark, f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id`` and ``quality`` (1 for good, 0 for junk)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dense vectors: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")
