"""A file-backed log of keyed JSON messages, used in place of a message broker."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id
from pyspark.sql.types import StructType

from wakeline.functions.clock import processing_time
from wakeline.functions.routing import DEFAULT_SHARDS, shard_for_key
from wakeline.schema import MESSAGES, build_schema
from wakeline.sources.storage import AppendLog
from wakeline.sources.tables import read_table


class MessageLog(AppendLog):
    """Stores messages in ``segment=<n>/shard=<k>`` directories, with optional header columns alongside the payload.

    A key is always routed to the same shard. Send order is preserved per key, both by
    ``sequence_no`` and when the shard's files are read in segment and file name order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        headers: StructType | None = None,
        num_shards: int = DEFAULT_SHARDS,
    ):
        super().__init__(
            spark, path, build_schema(MESSAGES, headers) if headers else MESSAGES
        )
        self.shards = num_shards

    def send(
        self,
        df: DataFrame,
        payload: Column,
        order_by: Sequence[str],
        segment_no: int | None = None,
    ) -> int:
        """Append one message per row as a single segment. ``df`` must have ``publish_id`` and ``partition_key``.

        Range partitioning lets a hot key span many consecutive files. It samples ``df`` first, so
        materialize expensive inputs. Payloads are encoded after the shuffle to reduce shuffle size.
        """
        sequence_no = monotonically_increasing_id() + self._next_sequence_no()
        messages_df = (
            df.withColumn("shard", shard_for_key("partition_key", self.shards))
            # Break ties on the source partition ID so that many rows with the same sort key can still be split.
            .withColumn("_origin", spark_partition_id())
            .repartitionByRange("shard", *order_by, "_origin")
            .sortWithinPartitions("shard", *order_by)
            .withColumns(
                {
                    "sequence_no": sequence_no,
                    "arrived_at": processing_time(),
                    "payload": payload,
                }
            )
        )
        return self.append(messages_df, segment_no, partition_by=["shard"])

    def _next_sequence_no(self) -> int:
        for segment_no in reversed(self.numbers()):
            max_sequence_no = (
                read_table(self.spark, self.folder(segment_no), MESSAGES)
                .agg(F.max("sequence_no"))
                .first()[0]
            )
            if max_sequence_no is not None:
                return max_sequence_no + 1
        return 0
