"""An idempotent producer that tracks published snapshots and audits their delivery."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wakeline.jobs.producer import REGIONAL_CONFIG, Producer, publish_snapshots
from wakeline.operators.delivery import reconcile
from wakeline.schema import INT, LONG, RECEIPTS, build_schema
from wakeline.sources.message_log import MessageLog
from wakeline.sources.storage import AppendLog, VersionedTable
from wakeline.sources.tables import read_table

logger = logging.getLogger(__name__)


class PublishLedger:
    """Publish state for a message log's single writer, stored in a dedicated directory.

    A run records new snapshots in ``claims``, writes their messages and ``receipts``, and finally commits an entry
    to ``runs``. All four writes use the same segment number, so every step is idempotent.
    """

    def __init__(
        self, log: MessageLog, path: str, producer_config: Producer = REGIONAL_CONFIG
    ):
        self.spark = log.spark
        self.log = log
        self.path = path
        self.producer = producer_config
        self.claims = AppendLog(
            self.spark, f"{path}/claims", build_schema(snapshot_id=LONG, run_no=INT)
        )
        self.receipts = AppendLog(self.spark, f"{path}/receipts", RECEIPTS)
        self.runs = AppendLog(
            self.spark, f"{path}/runs", build_schema(run_no=INT, sent=LONG)
        )

    def publish(self, fetches: DataFrame) -> int:
        """Resume any interrupted run, publish new fetches, and return the combined message count."""
        claimed_segments, sent = self.claims.numbers(), 0
        if claimed_segments and claimed_segments[-1] not in self.runs.numbers():
            if (
                not self._claim(claimed_segments[-1])
                .join(fetches, "snapshot_id", "anti")
                .isEmpty()
            ):
                raise ValueError(
                    f"run {len(claimed_segments)} was interrupted; pass all its fetches again to finish it"
                )
            sent = self._send(fetches, claimed_segments[-1], len(claimed_segments))
        segment = max(self.claims.next_number(), self.log.next_number())
        run_no = len(claimed_segments) + 1
        unclaimed_ids = fetches.select("snapshot_id").join(
            self.claims.read(), "snapshot_id", "anti"
        )
        self.claims.append(
            unclaimed_ids.withColumn("run_no", lit(run_no)).hint("rebalance"), segment
        )
        return sent + self._send(fetches, segment, run_no)

    def audit(self) -> DataFrame:
        """Reconcile receipts against the log, then store and return the mismatched publishes."""
        audit_results = reconcile(self.receipts.read(), self.log.read()).filter(
            col("status") != "match"
        )
        report = VersionedTable(
            self.spark, f"{self.path}/mismatches", audit_results.schema
        )
        report.replace(audit_results)
        mismatches = report.read()
        if mismatch_count := mismatches.count():
            logger.warning(
                "%d publishes do not match their receipts; see %s",
                mismatch_count,
                report.newest(),
            )
        return mismatches

    def _claim(self, segment: int) -> DataFrame:
        return read_table(self.spark, self.claims.folder(segment), self.claims.schema)

    def _send(self, fetches: DataFrame, segment: int, run_no: int) -> int:
        claimed = fetches.join(self._claim(segment), "snapshot_id", "semi")
        sent = publish_snapshots(
            claimed,
            self.log,
            self.producer,
            receipts_path=self.receipts.path,
            segment=segment,
        ).sent
        entry = self.spark.range(1, numPartitions=1)
        self.runs.append(
            entry.withColumns({"run_no": lit(run_no), "sent": lit(sent).cast("long")}),
            segment,
        )
        return sent
