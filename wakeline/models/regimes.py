"""Cluster reports into flight regimes using k-means on altitude, speed and vertical rate."""

import math
import operator
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    desc,
    floor,
    lit,
)

from wakeline.functions.reports import is_airborne, is_plausible
from wakeline.session import materialize_with_metrics
from wakeline.sources.tables import write_table

# Each feature is divided by its scale before distances are computed.
FEATURE_SCALES = {"baro_altitude": 1000.0, "velocity": 25.0, "vertical_rate": 3.0}

_CELLS_PER_UNIT = 4
# Stop iterating once updating the centres would reduce the cost by no more than this fraction.
_CONVERGENCE_TOLERANCE = 0.002

Centre = tuple[float, ...]


def _find_nearest_centre(centres: list[Centre]) -> dict[str, Column]:
    """Return the nearest centre's 1-based index and squared distance. Ties go to the lowest index."""
    distances = [
        sum(
            F.pow((col(name) - value) / scale, 2)
            for (name, scale), value in zip(FEATURE_SCALES.items(), centre)
        )
        for centre in centres
    ]
    distances = array(*distances).cast("array<double>")
    return {
        "regime": array_position(distances, array_min(distances)).cast("int"),
        "cost": array_min(distances),
    }


def _initialise_centres(
    reports: DataFrame, num_clusters: int, seed: int
) -> list[Centre]:
    """Compute initial centres from a weighted grid of reports. The grid is bounded, which caps the iteration cost."""
    cells, metrics = materialize_with_metrics(
        reports.groupBy(
            *(
                floor(col(name) / scale * _CELLS_PER_UNIT)
                for name, scale in FEATURE_SCALES.items()
            )
        ).agg(
            array_to_vector(
                array(*(avg(name) / scale for name, scale in FEATURE_SCALES.items()))
            ).alias("features"),
            count("*").alias("weight"),
        ),
        cells=count("*"),
    )
    if metrics["cells"] <= num_clusters:
        centres = [cell.features.toArray() for cell in cells.take(num_clusters)]
    else:
        k_means = KMeans(
            k=num_clusters,
            weightCol="weight",
            maxIter=30,
            tol=0.02,
            solver="row",
            seed=seed,
        )
        centres = k_means.fit(cells).clusterCenters()
    return [
        tuple((centre * list(FEATURE_SCALES.values())).tolist()) for centre in centres
    ]


def _refine_centres(
    reports: DataFrame, centres: list[Centre], num_clusters: int
) -> list[Centre]:
    """Run Lloyd's algorithm on all reports, reseeding empty or missing clusters with the highest-cost report."""
    while centres:
        centres = sorted(centres)
        assigned = reports.select(*FEATURE_SCALES).withColumns(
            _find_nearest_centre(centres)
        )
        clusters = (
            assigned.groupBy("regime")
            .agg(
                count("*").alias("size"),
                F.sum("cost").alias("cost"),
                array(*map(avg, FEATURE_SCALES)).alias("mean"),
            )
            .collect()
        )
        active_centres = [centres[cluster.regime - 1] for cluster in clusters]
        cost = sum(cluster.cost for cluster in clusters)
        if len(clusters) < num_clusters and cost > 0:
            centres = [
                *active_centres,
                tuple(
                    assigned.orderBy(desc("cost"), *FEATURE_SCALES)
                    .select(*FEATURE_SCALES)
                    .first()
                ),
            ]
            continue
        cost_reduction = sum(
            cluster.size * ((mean - value) / scale) ** 2
            for cluster, centre in zip(clusters, active_centres)
            for mean, value, scale in zip(cluster.mean, centre, FEATURE_SCALES.values())
            if not math.isclose(mean, value, abs_tol=1e-9)
        )
        if cost_reduction <= _CONVERGENCE_TOLERANCE * cost:
            return sorted(active_centres)
        centres = [tuple(cluster.mean) for cluster in clusters]
    return []


def learn_regimes(
    history: DataFrame, output_dir: str, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Write every valid airborne report with its regime, then save and return the cluster centres."""
    reports = history.filter(
        reduce(operator.and_, map(is_plausible, FEATURE_SCALES), is_airborne())
    )
    centres = _refine_centres(
        reports, _initialise_centres(reports, num_clusters, seed), num_clusters
    )
    assigned = write_table(
        reports.withColumns(_find_nearest_centre(centres)), f"{output_dir}/reports"
    )

    centre = lit([list(centre) for centre in centres]).cast("array<array<double>>")[
        col("regime") - 1
    ]
    regimes = assigned.groupBy("regime").agg(
        *(
            centre[axis].alias(name)
            for axis, name in enumerate(("altitude", "velocity", "vertical_rate"))
        ),
        count("*").alias("reports"),
        F.sum("cost").alias("cost"),
    )
    return write_table(regimes, f"{output_dir}/centres")
