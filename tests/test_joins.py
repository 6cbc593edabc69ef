import statistics

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from wakeline.operators.joins import GridAxis, join_grid_neighbours


def test_grid_join_balances_skewed_cell_pairs_across_partitions(spark):
    hot_count, sparse_count = 2000, 18_000
    points_df = spark.range(hot_count + sparse_count).withColumn(
        "x", when(col("id") < hot_count, 0).otherwise(col("id") * 100)
    )
    pairs_df = join_grid_neighbours(points_df, points_df, [GridAxis(col("x"), 1, 1)])
    partition_stats = (
        pairs_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum(col("a.id") * col("b.id")))
        .collect()
    )
    _, counts, checksums = zip(*partition_stats)
    assert sum(counts) == hot_count**2 + sparse_count
    assert sum(checksums) == sum(range(hot_count)) ** 2 + sum(
        i**2 for i in range(hot_count, hot_count + sparse_count)
    )
    assert len(counts) == 8 and max(counts) <= 3 * statistics.median(counts)
