"""Detect anomalous flights by comparing each flight with its peer group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    format_string,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from wakeline.operators.joins import balanced_join
from wakeline.operators.sequences import number_rows
from wakeline.operators.shapes import FLIGHT_KEY, WAYPOINTS, waypoint_distance
from wakeline.session import materialize

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
_QUARTILE_ACCURACY = 1000
# Lower bound on each feature's spread, so that low-variance groups do not inflate small deviations.
_MIN_SPREAD = {"path_km": 10.0, "detour": 0.05, "speed": 8.0, "altitude": 400.0}
_DESCRIPTION_COLUMNS = (
    "icao24",
    *FLIGHT_KEY,
    "end_time",
    "distance_km",
    "corridor_id",
    "is_partial",
)


def _extract_flight_features(flights: DataFrame, min_peers: int) -> DataFrame:
    """Return each flight's features, its ``peer_group`` for scoring and the ``wider_group`` it also contributes to."""
    direct_km = waypoint_distance(col("path")[0], col("path")[WAYPOINTS - 1])
    category_label = coalesce(
        concat(lit("category "), "category"), lit("unknown category")
    )
    corridor_group = format_string("%s along %s", category_label, "corridor_id")
    length_group = format_string(
        "%s over about %.0f km", category_label, F.pow(2, "length_class")
    )
    is_full_match = isnotnull("corridor_id") & ~col("is_partial")
    peer_counts = (
        flights.filter(is_full_match)
        .groupBy("corridor_id", "category")
        .agg(count("*").alias("alike"))
    )
    has_enough_peers = is_full_match & (col("alike") >= min_peers)
    return balanced_join(
        flights, peer_counts, ["corridor_id", "category"], "left"
    ).select(
        *_DESCRIPTION_COLUMNS,
        length_group.alias("wider_group"),
        when(has_enough_peers, corridor_group)
        .otherwise(length_group)
        .alias("peer_group"),
        "path_km",
        (1 - try_divide(direct_km, "distance_km")).alias("detour"),
        try_divide(
            col("distance_km") * 1000, col("end_time") - col("start_time")
        ).alias("speed"),
        "altitude",
    )


def _robust_z_score(feature: str) -> Column:
    """Return a feature's z-score based on the peer group's median and IQR, or 0 if the feature is null."""
    quartiles = col(f"{feature}_quartiles")
    spread = greatest(
        (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, lit(_MIN_SPREAD[feature])
    )
    return coalesce((col(feature) - quartiles[1]) / spread, lit(0.0))


def rank_by_anomaly_score(flights: DataFrame, min_peers: int = 8) -> DataFrame:
    """Rank all flights by descending anomaly ``score``, with its largest component as the ``reason``.

    A flight's peers are the flights of the same category that fully match its corridor. If there are fewer than
    ``min_peers``, or the flight is not a full match itself, flights of the same category and similar length are used
    instead. The score combines corridor offset, detour, speed and altitude, ignoring any that are missing.
    """
    features = materialize(_extract_flight_features(flights, min_peers))
    quartiles = (
        percentile_approx(feature, [0.25, 0.5, 0.75], _QUARTILE_ACCURACY).alias(
            f"{feature}_quartiles"
        )
        for feature in _MIN_SPREAD
    )
    peer_stats = (
        features.withColumn(
            "peer_group", explode(array_distinct(array("peer_group", "wider_group")))
        )
        .groupBy("peer_group")
        .agg(count("*").alias("peers"), *quartiles)
    )
    # The path score is one-sided: a below-median corridor offset or detour is not anomalous.
    components = {
        "path": greatest(
            _robust_z_score("path_km"), _robust_z_score("detour"), lit(0.0)
        ),
        "speed": F.abs(_robust_z_score("speed")),
        "altitude": F.abs(_robust_z_score("altitude")),
    }
    scores = {reason: col(f"{reason}_score") for reason in components}
    top_reasons = (
        when(score == greatest(*scores.values()), reason)
        for reason, score in scores.items()
    )
    scored = (
        balanced_join(features, peer_stats, ["peer_group"])
        .withColumns(
            {f"{reason}_score": component for reason, component in components.items()}
        )
        .select(*_DESCRIPTION_COLUMNS, "peer_group", "peers", *scores.values())
        .withColumn("score", sqrt(sum(score * score for score in scores.values())))
        .withColumn("reason", coalesce(*top_reasons))
    )
    return number_rows(scored, [desc("score"), *map(asc, FLIGHT_KEY)], "rank").select(
        "rank", *scored.columns
    )
