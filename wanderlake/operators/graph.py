"""Iterative graph algorithms on an edge table with `source` and `target` columns.

Messages are aggregated map-side before every shuffle, so nodes with a high in-degree add no extra
cost. State is checkpointed to shared storage during iteration, which truncates query plans and
lets a job survive executor loss.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    least,
    lit,
    min_by,
    stack,
    struct,
)

from wanderlake.operators.skew import salted_join
from wanderlake.sources.scratch import LoopState, materialize

_STEPS_PER_CHECKPOINT = 6
_ENDPOINT_COLUMNS = ("source", "target")


@dataclass(frozen=True)
class GraphLimits:
    """The maximum edge count to broadcast, and the out-degree above which a node is a hub."""

    broadcast_edges: int = 200_000
    hub_degree: int = 1_000_000


@contextmanager
def _prepare_edges(
    edges: DataFrame, limits: GraphLimits
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the edges prepared for repeated joins on `source`, and the checkpoint interval.

    Small edge tables are broadcast. Larger ones are partitioned by source once and cached, so each
    step shuffles only messages. If a hub would skew its partition, each step instead joins two
    materialized tables, which lets adaptive query execution split the skewed partition.
    """
    edges = materialize(edges, "edges")
    if edges.count() <= limits.broadcast_edges:
        yield broadcast(edges), _STEPS_PER_CHECKPOINT
    elif (
        not edges.groupBy("source")
        .count()
        .filter(col("count") > limits.hub_degree)
        .isEmpty()
    ):
        yield edges, 1
    else:
        n_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        cached = (
            edges.repartition(n_partitions, "source")
            .sortWithinPartitions("source")
            .persist()
        )
        try:
            yield cached.hint("merge"), _STEPS_PER_CHECKPOINT
        finally:
            cached.unpersist()


def _along(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Join each edge to its source node's state and rename `target` to `node`."""
    messages = edges.join(state.withColumnRenamed("node", "source"), "source")
    return messages.withColumnRenamed("target", "node")


def _self_loops(nodes: DataFrame) -> DataFrame:
    """Return one self-loop per node, which carries the node's state into the next step."""
    return nodes.select(col("node").alias("source"), col("node").alias("target"))


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in a single scan, without deduplicating."""
    return edges.select(
        stack(lit(2), *_ENDPOINT_COLUMNS, *reversed(_ENDPOINT_COLUMNS)).alias(
            *_ENDPOINT_COLUMNS
        )
    )


def connected_components(
    nodes: DataFrame, edges: DataFrame, limits: GraphLimits = GraphLimits()
) -> DataFrame:
    """Return each `node` with a `label` that identifies its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the lowest hash, so even a long chain shrinks by a constant factor per step.
    Salted joins spread a hub's edges, and the nodes that merge into it, across several tasks.
    """
    contractions = []
    for step in count():
        undirected_edges = add_reverse_edges(
            edges.filter(col("source") != col("target"))
        ).distinct()
        edges = materialize(undirected_edges, "contraction")
        if not (n_edges := edges.count()):
            break
        hashed = (
            expr(f"struct(xxhash64({step}, {endpoint}), {endpoint} AS id)")
            for endpoint in _ENDPOINT_COLUMNS
        )
        min_hash_label = F.min(least(*hashed))["id"].alias("label")
        by_node = edges.groupBy(col("source").alias("node"))
        mapping = materialize(
            by_node.agg(min_hash_label, F.count("*").alias("n_rows")), "merges"
        )
        hubs = mapping.filter(col("n_rows") > limits.hub_degree).select(
            "node", "n_rows"
        )
        hubs = None if n_edges <= limits.hub_degree or hubs.isEmpty() else hubs
        contractions.append((mapping.drop("n_rows"), hubs))
        for endpoint in _ENDPOINT_COLUMNS:
            edges = _relabel(edges, endpoint, mapping, hubs)

    # Compose the mappings in reverse order so the smallest tables are joined first.
    (labels, _), *earlier_mappings = reversed(
        [(nodes.withColumn("label", col("node")), None), *contractions]
    )
    for mapping, hubs in earlier_mappings:
        labels = _relabel(mapping, "label", labels, hubs)
    return labels


def _relabel(
    rows: DataFrame, column: str, labels: DataFrame, hubs: DataFrame | None
) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select("node", "label").toDF(column, "replacement")
    if hubs is None:
        joined = rows.join(lookup, column, "left")
    else:
        hub_counts = hubs.toDF(column, "n_rows")
        joined = salted_join(rows, lookup, [column], rows.columns, "left", hub_counts)
    return joined.withColumn(column, coalesce("replacement", column)).select(
        *rows.columns
    )


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    n_steps: int,
    damping: float,
    limits: GraphLimits = GraphLimits(),
) -> DataFrame:
    """Return each `node` with its `pagerank` after `n_steps`. Dangling nodes spread rank evenly."""
    n_nodes = max(nodes.count(), 1)
    out_degrees = materialize(edges.groupBy("source").count(), "degrees")
    weighted_edges = edges.join(out_degrees, "source").selectExpr(
        "source", "target", "1 / count AS share"
    )
    transitions = weighted_edges.union(_self_loops(nodes).withColumn("share", lit(0.0)))

    state = LoopState(nodes.sparkSession, "pagerank")
    ranks = nodes.withColumn("pagerank", lit(1 / n_nodes))
    with _prepare_edges(transitions, limits) as (transitions, _):
        for _ in range(n_steps):
            inflow = damping * F.sum(col("pagerank") * col("share"))
            contributions = state.save(
                _along(transitions, ranks).groupBy("node").agg(inflow.alias("inflow"))
            )
            # Ranks sum to 1, so distribute any rank not propagated along an edge uniformly.
            base_rank = (1 - contributions.agg(F.sum("inflow")).scalar()) / n_nodes
            ranks = contributions.select(
                "node", (col("inflow") + base_rank).alias("pagerank")
            )
    return ranks


def shortest_path_costs(
    edges: DataFrame, start_costs: DataFrame, limits: GraphLimits = GraphLimits()
) -> DataFrame:
    """Return the minimum `cost` of each reachable `node`, with no hop limit.

    Each edge must have a `length` >= 0. `start_costs` holds the initial cost of each start node.
    Only the frontier (nodes whose cost just decreased) is joined to the edges, and the search
    ends when it is empty.
    """
    path_edges = edges.select("source", "target", "length").filter(
        col("source") != col("target")
    )
    min_cost = least(F.min("cost"), F.min("offer"))
    is_improved = ~min_cost.eqNullSafe(F.min("cost"))

    state = LoopState(edges.sparkSession, "paths")
    costs = frontier = start_costs.select("node", "cost")
    with _prepare_edges(path_edges, limits) as (path_edges, _):
        while not frontier.isEmpty():
            candidates = _along(path_edges, frontier).selectExpr(
                "node", "cost + length AS offer"
            )
            combined = costs.unionByName(candidates, allowMissingColumns=True)
            updated = state.save(
                combined.groupBy("node").agg(
                    min_cost.alias("cost"), is_improved.alias("fell")
                )
            )
            costs, frontier = updated.drop("fell"), updated.filter("fell")
    return costs


def label_propagation(
    nodes: DataFrame,
    edges: DataFrame,
    n_steps: int,
    limits: GraphLimits = GraphLimits(),
) -> DataFrame:
    """Return each `node` with its `label` after `n_steps` of synchronous label propagation.

    Edges are treated as undirected. Each node takes the most frequent label among itself and its
    neighbours, with ties broken by the smallest label.
    """
    adjacency = add_reverse_edges(edges).union(_self_loops(nodes)).distinct()
    most_frequent_label = min_by("label", struct(-col("count"), "label")).alias("label")

    state = LoopState(nodes.sparkSession, "labels")
    labels = nodes.withColumn("label", col("node"))
    with _prepare_edges(adjacency, limits) as (adjacency, checkpoint_interval):
        for step in range(1, n_steps + 1):
            label_counts = _along(adjacency, labels).groupBy("node", "label").count()
            labels = label_counts.groupBy("node").agg(most_frequent_label)
            if step % checkpoint_interval == 0 or step == n_steps:
                labels = state.save(labels)
    return labels


def with_group_stats(labels: DataFrame) -> DataFrame:
    """Add the group's `size` and smallest node (`least`) to each labelled node.

    Both sides of the join are materialized first so Spark can split a skewed group's partition.
    """
    labels = materialize(labels, "labels")
    group_stats = labels.groupBy("label").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    return labels.join(materialize(group_stats, "groups"), "label")
