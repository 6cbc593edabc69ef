"""Small test corpora. All texts here are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row digest copies node size start piece ids decoded offset score margin rejected predicted lang_pred label draw "
    "count name symbol kept keep_id component licenses slot rank host path rule verdict width"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka to mi ru sen la bo"
) -> str:
    """Generate a text of random words, each with one to four syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


# Null, empty, blank and very long texts, a duplicate row, a duplicate id and null ids.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (904, "12 + 34 = 46"),
    (905, generate_text(905, 200_000)),
    (906, generate_text(906, 40)),
    (906, generate_text(906, 40)),
    (906, generate_text(907, 40)),
    (None, generate_text(908, 40)),
    (None, None),
    (-(2**63), "naïve 東京 😀 \0 <|endoftext|>"),
]


def documents(spark, rows: Iterable[tuple], num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang])`` tuples and add the ``CONFLICTING_COLUMNS``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    docs = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return add_conflicting_columns(docs).repartition(num_partitions)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def assert_columns_unchanged(filtered_df: DataFrame, input_df: DataFrame) -> list:
    """Assert that a filter preserved every input column, and return the filtered rows."""
    rows = filtered_df.collect()
    assert filtered_df.dtypes == input_df.dtypes and all(
        row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS
    )
    return rows


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_corpus_sql(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).fetchall()
