"""Predefined corpus queries. Each runs one operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, inline_outer, length, lower, sha2

from wakeline.llm import (
    bpe,
    exact_dedup,
    jaccard,
    language,
    licenses,
    neighbours,
    packing,
    quality,
    tables,
    training_order,
    urls,
)
from wakeline.session import new_workspace_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net", "/"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag documents in the fold held out from training. Documents with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to the shared workspace as shuffled 2,048-token sequences and return each one's location."""
    codec = bpe.BytePairCodec(bpe.vocabulary_path(BYTE_VOCABULARY))
    docs = tables.documents(spark, data_dir)
    path = new_workspace_path(spark, "shards")
    return training_order.write_shards(
        docs, codec, path, "epoch-0", codec.special_ids["<|endoftext|>"]
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, holding out a quarter of the corpus from training."""
    docs = tables.documents(spark, data_dir)
    held_out = _is_held_out(4, 2)
    predictions = language.identify_language(docs, language.fit(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "margin", "rejected"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out a third of the labels from training."""
    docs = tables.documents(spark, data_dir)
    held_out = _is_held_out(3, 1)
    model = quality.fit(docs, tables.labels(spark, data_dir).filter(~held_out))
    return quality.score(docs, model).select("doc_id", held_out, "score", "predicted")


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by the longest matching rule, falling back to a trained model."""
    classified = urls.judge(tables.pages(spark, data_dir), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and the SHA-256 hashes of its token ids and decoded text."""
    codec = bpe.BytePairCodec(bpe.vocabulary_path(BYTE_VOCABULARY))
    return bpe.encode_and_decode(tables.documents(spark, data_dir), codec).select(
        "doc_id",
        (length("ids") / bpe.ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the smallest id in its connected component.

    Two documents are connected if their Jaccard similarity is at least 80%.
    """
    return jaccard.assign_components(tables.documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest cosine neighbours of each vector whose id is divisible by 50."""
    vectors = tables.embeddings(spark, data_dir)
    return neighbours.find_nearest_neighbours(
        vectors.filter(col("vec_id") % 50 == 0), vectors
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position, replacing its ids with a checksum."""
    pieces = packing.tokenize_and_split(
        docs, bpe.BytePairCodec(bpe.vocabulary_path(WORD_VOCABULARY)), end_id=0
    )
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`pack_documents` on the whole corpus."""
    return pack_documents(tables.documents(spark, data_dir))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license match with its coverage and span. Unmatched documents get one null-license row."""
    return licenses.scan(tables.documents(spark, data_dir)).select(
        "doc_id", inline_outer("licenses")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the largest id with identical text, the group size, and whether it is kept."""
    groups = exact_dedup.find_duplicate_groups(tables.documents(spark, data_dir))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )
