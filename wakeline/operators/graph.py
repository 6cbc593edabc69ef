"""Graph algorithms on tables of edges from ``source`` to ``target``.

Each iteration is a join and an aggregate whose result is stored in the shared folder, so plans stay
short and a lost executor costs one iteration at most.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from wakeline.operators.joins import broadcast_limit
from wakeline.session import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

# An upper bound for a node id of a few numbers, with its score.
_SCORE_BYTES = 64


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """The ``score`` of each ``node`` for edges with a ``weight``. Dead ends share theirs with all nodes."""
    outgoing = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    share = col("weight") / col("outgoing")
    shares = edges.join(outgoing, "source").select(
        "source", "target", share.alias("share")
    )
    # A loop that carries nothing keeps a node in the result even if no edge leads to it.
    nodes = edges.select(explode(array("source", "target")).alias("source")).distinct()
    loops = nodes.withColumns({"target": col("source"), "share": lit(0.0)})
    is_loop = col("share") == 0
    links, measured = materialize_with_metrics(
        shares.unionByName(loops), nodes=count_if(is_loop)
    )
    node_count = max(measured["nodes"], 1)
    strategy = (
        "broadcast"
        if node_count * _SCORE_BYTES <= broadcast_limit(edges.sparkSession)
        else "merge"
    )

    scores = links.filter(is_loop).select(
        col("source").alias("node"), lit(1 / node_count).alias("score")
    )
    for _ in range(iterations):
        flow = (
            links.join(scores.hint(strategy), col("source") == col("node"))
            .groupBy(col("target").alias("node"))
            .agg(F.sum(col("score") * col("share") * damping).alias("received"))
        )
        received, measured = materialize_with_metrics(flow, passed=F.sum("received"))
        # Scores sum to 1, so what no edge carried is exactly what is spread evenly.
        evenly = (1 - (measured["passed"] or 0.0)) / node_count
        scores = received.select("node", (col("received") + evenly).alias("score"))
    return scores


def shortest_paths(edges: DataFrame, origins: DataFrame, *costs: str) -> DataFrame:
    """For each ``node`` reachable from ``origins``, the least sum of each cost column, independently.

    Only nodes that improved in one iteration are expanded in the next. Costs must not be negative.
    """
    steps = materialize(
        edges.select(
            col("source").alias("node"), "target", struct(*costs).alias("step")
        )
    )
    least = struct(*(F.min(cost).alias(cost) for cost in costs))
    known = struct(
        *(F.min(when(col("is_known"), col(cost))).alias(cost) for cost in costs)
    )

    best = origins.select(
        "node",
        *(lit(0).cast("long").alias(cost) for cost in costs),
        lit(True).alias("improved")
    )
    while True:
        best, measured = materialize_with_metrics(best, improved=count_if("improved"))
        if not measured["improved"]:
            return best.drop("improved")
        onward = ((col(cost) + col("step")[cost]).alias(cost) for cost in costs)
        offers = (
            best.filter("improved")
            .join(steps, "node")
            .select(col("target").alias("node"), *onward)
        )
        best = (
            best.select("node", *costs, lit(True).alias("is_known"))
            .unionByName(offers, allowMissingColumns=True)
            .groupBy("node")
            .agg(least.alias("least"), (least != known).alias("improved"))
            .select("node", "least.*", "improved")
        )


def find_roots(parents: DataFrame) -> DataFrame:
    """The ``root`` of each ``node`` in a forest given by ``parent`` links, where a root is its own parent.

    Every iteration replaces a link by its parent's link, so a chain of n nodes takes log2(n) of them.
    The links are written as tables: a checkpoint would inherit a size estimate that each self-join squares.
    """
    links = parents.select(
        "node", "parent", (col("node") == col("parent")).alias("settled")
    )
    iterations = IterationCheckpointer("links")
    while True:
        links = iterations.store(links)
        unsettled = links.filter(~col("settled")).select(
            "node", col("parent").alias("via")
        )
        if unsettled.isEmpty():
            return links.select("node", col("parent").alias("root"))
        jumped = unsettled.join(links.withColumnRenamed("node", "via"), "via").drop(
            "via"
        )
        links = links.filter("settled").unionByName(jumped)


def connected_components(edges: DataFrame) -> DataFrame:
    """The ``component`` of each ``node`` that has an edge, named after its lowest node.

    Every node hooks onto its lowest neighbour, the resulting trees are contracted to their roots, and
    the much smaller graph between the roots is solved in the same way.
    """
    ends = edges.select(
        explode(array("source", "target")).alias("node"),
        F.least("source", "target").alias("low"),
    )
    roots = find_roots(ends.groupBy("node").agg(F.min("low").alias("parent")))

    contracted = edges
    for end in ("source", "target"):
        contracted = (
            contracted.join(roots.withColumnRenamed("node", end), end)
            .drop(end)
            .withColumnRenamed("root", end)
        )
    between, measured = materialize_with_metrics(
        contracted.filter(col("source") != col("target"))
        .select("source", "target")
        .distinct(),
        edges=count("*"),
    )
    if not measured["edges"]:
        return roots.withColumnRenamed("root", "component")
    merged = connected_components(between).withColumnRenamed("node", "root")
    return roots.join(merged, "root", "left").select(
        "node", coalesce("component", "root").alias("component")
    )
