"""Predict an aircraft's category from its flight characteristics."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    lower,
    percentile,
    rint,
    try_divide,
    when,
)

from wakeline.functions.reports import is_airborne, known_category, plausible_or_null
from wakeline.functions.text import has_text
from wakeline.models.learning import EvaluationResult, is_held_out, write_report
from wakeline.schema import TEXT, build_schema
from wakeline.session import materialize_with_metrics, get_shuffle_partitions
from wakeline.sources.storage import exists, publish_folder
from wakeline.sources.tables import read_table

# State fields required for feature extraction.
FIELDS = (
    "icao24",
    "category",
    "on_ground",
    "velocity",
    "vertical_rate",
    "baro_altitude",
    "geo_altitude",
)

_TRAINING_ROWS_PER_TASK = 10_000
# Sentinel below every real feature value, so that the trees can split on missing values.
_MISSING_VALUE = -1000.0


def _quantiles(value: Column, resolution: float, *probabilities: float) -> list[Column]:
    """Compute exact quantiles of a bounded column, first rounding to ``resolution`` to keep cardinality low."""
    scaled_quantiles = percentile(
        rint(value / resolution).cast("int"), list(probabilities)
    )
    return [scaled_quantiles[i] * resolution for i in range(len(probabilities))]


def _build_feature_aggregates() -> dict[str, Column]:
    """Build per-address features. Quantiles describe the usual aircraft; extremes reveal others sharing the address."""
    speed, vertical_rate = (
        when(is_airborne(), plausible_or_null(name))
        for name in ("velocity", "vertical_rate")
    )
    altitude = when(
        is_airborne(),
        coalesce(plausible_or_null("baro_altitude"), plausible_or_null("geo_altitude")),
    )
    median_speed, p95_speed = _quantiles(speed, 1, 0.5, 0.95)
    (level_speed,) = _quantiles(when(F.abs(vertical_rate) <= 1, speed), 1, 0.5)
    (approach_speed,) = _quantiles(when(altitude < 1500, speed), 1, 0.5)
    (p90_altitude,) = _quantiles(altitude, 50, 0.9)
    (climb_rate,), (sink_rate,) = (
        _quantiles(when(rate > 1.5, rate), 0.1, 0.5)
        for rate in (vertical_rate, -vertical_rate)
    )
    features = {
        "usual_speed": median_speed,
        "top_speed": p95_speed,
        "level_speed": level_speed,
        "approach_speed": approach_speed,
        "ceiling": p90_altitude,
        "climb_rate": climb_rate,
        "sink_rate": sink_rate,
        "steepness": try_divide(
            coalesce((climb_rate + sink_rate) / 2, climb_rate, sink_rate), p95_speed
        ),
        "least_speed": F.min(speed),
        "greatest_speed": F.max(speed),
        "greatest_altitude": F.max(altitude),
    }
    return {
        name: coalesce(value, lit(_MISSING_VALUE)) for name, value in features.items()
    }


def extract_aircraft_features(reports: DataFrame) -> DataFrame:
    """Return one row per lower-cased address with its ``reports`` count, ``label`` and features.

    All aggregates are exact and have bounded state, so streaming results do not depend on micro-batch boundaries.
    """
    aggregates = {
        "reports": count("*"),
        "label": F.max(known_category()),
        **_build_feature_aggregates(),
    }
    by_address = reports.filter(has_text("icao24")).groupBy(
        lower("icao24").alias("icao24")
    )
    return by_address.agg(*(value.alias(name) for name, value in aggregates.items()))


@dataclass(frozen=True)
class CategoryModel:
    """A random forest on the output of :func:`extract_aircraft_features`; ``forest`` is None if there were no labels."""

    forest: PipelineModel | None

    @classmethod
    def fit(
        cls, examples: DataFrame, num_examples: int, model_dir: str, seed: int
    ) -> "CategoryModel":
        """Fit on ``examples``, which has ``num_examples`` labelled aircraft, and save the model in ``model_dir``."""
        if not num_examples:
            return cls(None)
        # Deterministic partitioning and row order make bootstrap sampling, and so the predictions, reproducible.
        num_partitions = min(
            get_shuffle_partitions(examples.sparkSession),
            1 + num_examples // _TRAINING_ROWS_PER_TASK,
        )
        stages = [
            StringIndexer(inputCol="label", outputCol="class", handleInvalid="keep"),
            VectorAssembler(
                inputCols=list(_build_feature_aggregates()), outputCol="features"
            ),
            RandomForestClassifier(
                labelCol="class", numTrees=50, maxDepth=7, maxBins=64, seed=seed
            ),
        ]
        training = examples.repartition(num_partitions, "icao24").sortWithinPartitions(
            "icao24"
        )
        # Copying drops the training summary, which references the session and cannot be serialized to executors.
        forest = Pipeline(stages=stages).fit(training).copy()
        forest.save(f"{model_dir}/model")
        return cls(forest)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "CategoryModel":
        """Load the model that :func:`train` saved in ``model_dir``."""
        if not exists(spark, f"{model_dir}/aircraft"):
            raise FileNotFoundError(f"{model_dir} holds no trained model")
        return cls(
            PipelineModel.load(f"{model_dir}/model")
            if exists(spark, f"{model_dir}/model")
            else None
        )

    def _category(self, label_index: Column) -> Column:
        """Map a zero-based label index, ordered by descending frequency, back to its category."""
        return get(
            lit([int(label) for label in self.forest.stages[0].labelsArray[0]]),
            label_index.cast("int"),
        )

    def predict(self, aircraft: DataFrame) -> DataFrame:
        """Add the ``predicted`` category, which does not depend on an aircraft's own label."""
        if self.forest is None:
            return aircraft.withColumn("predicted", lit(None).cast("int"))
        predicted = self._category(col("prediction")).alias("predicted")
        return self.forest.transform(aircraft).select(*aircraft.columns, predicted)

    def accuracies(self) -> list[Column]:
        """Return aggregates for model accuracy and majority-class baseline accuracy over labelled predictions."""
        majority_class = lit(None) if self.forest is None else self._category(lit(0))
        predictions = {
            "accuracy": col("predicted"),
            "baseline_accuracy": majority_class,
        }
        return [
            avg((col("label") == prediction).cast("int")).alias(name)
            for name, prediction in predictions.items()
        ]


def train(history: DataFrame, model_dir: str, seed: int = 1) -> None:
    """Train on all labelled aircraft and atomically publish the model and known addresses to a new directory."""

    def write_artifacts(staging_dir: str) -> None:
        aircraft, metrics = materialize_with_metrics(
            extract_aircraft_features(history), examples=count("label")
        )
        CategoryModel.fit(
            aircraft.filter(isnotnull("label")), metrics["examples"], staging_dir, seed
        )
        aircraft.select("icao24").write.parquet(f"{staging_dir}/aircraft")

    if not publish_folder(history.sparkSession, model_dir, write_artifacts):
        raise FileExistsError(model_dir)


def read_known_aircraft(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the ``icao24`` of every aircraft, labelled or not, in the history passed to :func:`train`."""
    return read_table(spark, f"{model_dir}/aircraft", build_schema(icao24=TEXT))


def predict_categories(
    history: DataFrame, output_dir: str, seed: int = 1
) -> EvaluationResult:
    """Predict every aircraft's category with a random forest; save the model and its held-out accuracy."""
    is_training = isnotnull("label") & ~col("held_out")
    aircraft = extract_aircraft_features(history).withColumn("held_out", is_held_out())
    aircraft, metrics = materialize_with_metrics(
        aircraft, examples=count_if(is_training)
    )
    model = CategoryModel.fit(
        aircraft.filter(is_training), metrics["examples"], output_dir, seed
    )

    predictions = model.predict(aircraft).select(
        "icao24", "held_out", "label", "predicted"
    )
    held_out = predictions.filter(col("held_out") & isnotnull("label"))
    eval_metrics = held_out.agg(
        count("*").alias("held_out_aircraft"), *model.accuracies()
    )
    return EvaluationResult(
        predictions, write_report(eval_metrics, f"{output_dir}/report")
    )
