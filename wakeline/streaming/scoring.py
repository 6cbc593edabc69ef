"""Streaming inference of aircraft categories using a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from wakeline.models import category
from wakeline.models.learning import write_report
from wakeline.operators.messages import decode_messages
from wakeline.schema import INT, LONG, TEXT, build_schema
from wakeline.sources.storage import FoldedTable, NumberedFolders
from wakeline.streaming.runner import Run


class StreamingCategoryScorer(FoldedTable):
    """Predict each aircraft's category from all of its streamed messages so far. The model is not retrained."""

    SCHEMA = build_schema(icao24=TEXT, messages=LONG, label=INT, predicted=INT)

    def __init__(self, spark: SparkSession, path: str, model_dir: str):
        super().__init__(spark, path, self.SCHEMA, self._merge)
        self.model_dir = model_dir
        self.model = category.CategoryModel.load(spark, model_dir)

    @staticmethod
    def _merge(changes: DataFrame) -> DataFrame:
        latest_prediction = F.max(struct("messages", "label", "predicted"))
        return (
            changes.groupBy("icao24")
            .agg(latest_prediction.alias("newest"))
            .select("icao24", "newest.*")
        )

    def _score(self, features: DataFrame, batch_id: int) -> None:
        self.apply(
            self.model.predict(features).withColumnRenamed("reports", "messages"),
            batch_id,
        )

    def start(self, messages: DataFrame, run: Run) -> StreamingQuery:
        """Start scoring a message stream. Each micro-batch scores and writes only the aircraft it contains."""
        features = category.extract_aircraft_features(
            decode_messages(messages, category.FIELDS)
        )
        return run.each_batch(features, self._score, self, "update")

    def predictions(self) -> DataFrame:
        """Return the current predictions, with ``is_new`` flagging aircraft absent from the training history."""
        known_aircraft = category.read_known_aircraft(
            self.spark, self.model_dir
        ).withColumn("is_known", lit(True))
        joined_df = self.read().join(known_aircraft, "icao24", "left")
        return joined_df.select(
            "icao24",
            isnull("is_known").alias("is_new"),
            "messages",
            "label",
            "predicted",
        )

    def evaluate(self) -> dict:
        """Write and return the model and baseline accuracy on unseen aircraft that report a category."""
        eval_df = self.predictions().filter(col("is_new") & isnotnull("label"))
        metrics = eval_df.agg(
            count("*").alias("new_aircraft"), *self.model.accuracies()
        )
        reports = NumberedFolders(self.spark, self.path, "report")
        return write_report(metrics, reports.folder(reports.next_number()))
