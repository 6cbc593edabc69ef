"""Detect aircraft ground locations and analyse the route network between them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    lit,
    struct,
    when,
)

from wakeline.functions.clock import HOUR, MINUTE
from wakeline.functions.reports import has_valid_coordinates
from wakeline.functions.text import null_if_empty
from wakeline.operators.graph import connected_components, page_rank, shortest_paths
from wakeline.operators.joins import balanced_join
from wakeline.operators.sequences import with_neighbours
from wakeline.operators.tracks import seconds_to, get_track_points
from wakeline.session import materialize

PLACE_CELLS_PER_DEGREE = 2
AIRFIELD_CELLS_PER_DEGREE = 64
SHORTEST_TRIP = 10 * MINUTE
LONGEST_TRIP = 6 * HOUR


def _cell(lat: str, lon: str, cells_per_degree: int) -> Column:
    y, x = (floor(col(name) * cells_per_degree).cast("int") for name in (lat, lon))
    return struct(y.alias("y"), x.alias("x"))


def _cell_columns(cell_col: str, prefix: str = "cell") -> list[Column]:
    return [col(cell_col)[axis].alias(f"{prefix}_{axis}") for axis in "yx"]


def trips(history: DataFrame) -> DataFrame:
    """Infer trips from an aircraft's consecutive ground points in different places, a plausible flight time apart."""
    ground_points = get_track_points(history.filter("on_ground"))
    places = ground_points.select(
        "icao24",
        "time_position",
        _cell("lat", "lon", PLACE_CELLS_PER_DEGREE).alias("place"),
    )
    transitions = with_neighbours(
        places, ["icao24"], "time_position", within=LONGEST_TRIP
    ).select(
        "icao24",
        col("previous.place").alias("source"),
        col("place").alias("target"),
        seconds_to("previous").alias("seconds"),
    )
    return transitions.filter(
        (col("seconds") >= SHORTEST_TRIP) & (col("source") != col("target"))
    )


def aggregate_routes(history: DataFrame) -> DataFrame:
    """Compute the trip count, distinct aircraft count and median duration per origin-destination pair.

    The median is exact. Its aggregation buffer counts distinct durations, which the trip limits cap at 21,001.
    """
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").cast("long")
    aggregates = {
        "trips": count("*"),
        "aircraft": count_distinct("icao24"),
        "median_seconds": median,
    }
    return (
        trips(history)
        .groupBy("source", "target")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select(
            *_cell_columns("source", "from"),
            *_cell_columns("target", "to"),
            *aggregates,
        )
    )


def _build_route_graph(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the edges (trip count and minimum duration) and nodes (departure and arrival counts)."""
    aggregates = count("*").alias("weight"), F.min("seconds").alias("travel_seconds")
    edges = materialize(trips(history).groupBy("source", "target").agg(*aggregates))

    def count_trips(endpoint: str) -> Column:
        return F.sum(when(col("end") == endpoint, col("weight")).otherwise(0))

    nodes = (
        edges.unpivot("weight", ["source", "target"], "end", "node")
        .groupBy("node")
        .agg(
            count_trips("source").alias("departures"),
            count_trips("target").alias("arrivals"),
        )
    )
    return edges, nodes


def compute_hub_scores(history: DataFrame) -> DataFrame:
    """Compute each place's departures, arrivals and PageRank in the route graph."""
    edges, nodes = _build_route_graph(history)
    return nodes.join(page_rank(edges), "node").select(
        *_cell_columns("node"), "departures", "arrivals", "score"
    )


def distances_from_busiest(history: DataFrame) -> DataFrame:
    """Compute the minimum hops and minimum travel time from the place with most departures; null if unreachable."""
    edges, nodes = _build_route_graph(history)
    busiest_node = nodes.orderBy(desc("departures"), "node").limit(1)
    distances = shortest_paths(
        edges.withColumn("hops", lit(1)), busiest_node, "hops", "travel_seconds"
    )
    return nodes.join(distances, "node", "left").select(
        *_cell_columns("node"), col("hops").cast("int").alias("hops"), "travel_seconds"
    )


def detect_airfields(history: DataFrame, min_aircraft: int = 2) -> DataFrame:
    """Find clusters of adjacent grid cells with ground reports from at least ``min_aircraft`` aircraft."""
    ground_stats = materialize(
        history.filter(col("on_ground") & has_valid_coordinates())
        .groupBy(
            _cell("latitude", "longitude", AIRFIELD_CELLS_PER_DEGREE).alias("node"),
            null_if_empty("icao24").alias("icao24"),
        )
        .agg(
            count("*").alias("reports"),
            F.sum("latitude").alias("lat_sum"),
            F.sum("longitude").alias("lon_sum"),
        )
    )
    cells = ground_stats.select(col("node").alias("source")).distinct()
    # Adjacency is symmetric, so half of the neighbourhood finds every pair. Each cell also gets a self-loop.
    half_neighbourhood = [
        struct((col("source.y") + dy).alias("y"), (col("source.x") + dx).alias("x"))
        for dy, dx in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))
    ]
    edges = cells.withColumn("target", explode(array(*half_neighbourhood))).join(
        cells.withColumnRenamed("source", "target"), "target", "left_semi"
    )
    components = connected_components(materialize(edges))
    return (
        balanced_join(ground_stats, components, ["node"])
        .groupBy("component")
        .agg(
            count_distinct("node").alias("cells"),
            F.sum("reports").alias("reports"),
            count_distinct("icao24").alias("aircraft"),
            (F.sum("lat_sum") / F.sum("reports")).alias("lat"),
            (F.sum("lon_sum") / F.sum("reports")).alias("lon"),
        )
        .filter(col("aircraft") >= min_aircraft)
        .select(
            *_cell_columns("component"), "cells", "reports", "aircraft", "lat", "lon"
        )
    )
