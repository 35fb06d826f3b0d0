"""Rank each node's two-hop neighbours by route count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    xxhash64,
)

from wanderlake.operators.ranking import Order, top_per_group, with_preceding_aggregates
from wanderlake.operators.skew import salted_join
from wanderlake.sources.scratch import materialize

# Nodes above this out-degree are hubs. Routes through them are not enumerated individually.
HUB_DEGREE_THRESHOLD = 100

_PAIR_KEYS = ["source", "target"]


def top_two_hop_targets(
    edges: DataFrame,
    k: int,
    skip_linked: bool = True,
    busy_degree: int = HUB_DEGREE_THRESHOLD,
) -> DataFrame:
    """Return the exact top `k` other nodes (`target`) per `source`, by two-hop route count.

    `edges` must be deduplicated and materialized. The result includes `n_routes` and `position`,
    with ties broken by ascending target. `skip_linked` excludes a source's direct successors.
    """
    candidates = find_two_hop_candidates(edges, k, busy_degree)
    if skip_linked:
        candidates = candidates.join(edges, _PAIR_KEYS, "left_anti")
    return top_per_group(candidates, ["source"], [desc("n_routes"), "target"], k)


def find_two_hop_candidates(
    edges: DataFrame, k: int, busy_degree: int = HUB_DEGREE_THRESHOLD
) -> DataFrame:
    """Return pairs with exact `n_routes`, covering at least each source's top `k` unlinked targets.

    Enumerating every route through a hub would cross join its predecessors with its successors.
    Instead, hub routes are counted once for all sources that link to the same set of hubs, and
    each source reads only the prefix of that ranking that could reach its top `k`. The largest
    hub in a set is not fully expanded: a target reachable only through it has one route, so its
    first few targets in ascending order suffice, and other candidates are checked by a lookup.
    """
    degrees = edges.groupBy("source").agg(count("*").alias("degree"))
    hubs = degrees.filter(col("degree") > busy_degree).withColumnRenamed(
        "source", "via"
    )
    hubs = materialize(hubs, "busy-nodes")
    first_hops = edges.selectExpr("source", "target AS via")
    second_hops = edges.selectExpr("source AS via", "target")
    in_degrees = first_hops.groupBy("via").agg(count("*").alias("n_rows"))

    # Collapse each hub's outgoing edges into a single row with a null target.
    collapsed_hops = second_hops.join(hubs, "via", "left_anti").unionByName(
        hubs, allowMissingColumns=True
    )
    hops = salted_join(
        first_hops, collapsed_hops, ["via"], ["source"], counts=in_degrees
    )
    routes = (
        hops.dropna(subset="target")
        .groupBy(_PAIR_KEYS)
        .agg(count("*").alias("n_routes"))
    )
    if not hubs.isEmpty():
        # Read past the top k to allow for exclusions: at most the source and its direct successors.
        depths = degrees.select("source", (col("degree") + 1 + k).alias("depth"))
        routes = _add_hub_routes(
            routes, hops.dropna(subset="degree"), second_hops, depths
        )
    return routes.filter(col("source") != col("target"))


def _add_hub_routes(
    non_hub_routes: DataFrame,
    edges_to_hubs: DataFrame,
    second_hops: DataFrame,
    depths: DataFrame,
) -> DataFrame:
    # Fingerprint each hub set by XORing hashes, which avoids collecting its members.
    hub_set = struct(
        *(bit_xor(xxhash64(lit(seed), "via")).alias(seed) for seed in "ab")
    )
    largest_hub = max_by("via", struct("degree", "via")).alias("via")
    sources = edges_to_hubs.groupBy("source").agg(hub_set.alias("hub_set"), largest_hub)
    sources = materialize(sources.join(depths, "source"), "hub-sources")
    hub_sets = sources.groupBy("hub_set", "via").agg(
        F.min("source").alias("source"), F.max("depth").alias("depth")
    )
    hub_sets = materialize(hub_sets, "hub-sets")
    largest_hub_edges = second_hops.join(
        hub_sets.select("via").distinct(), "via", "left_semi"
    )
    largest_hub_edges = _with_group_rank(largest_hub_edges, ["via"], ["target"])
    largest_hub_lookup = largest_hub_edges.selectExpr(
        "via", "target", "1L AS n_largest"
    )

    members = edges_to_hubs.join(
        hub_sets.selectExpr("source", "hub_set", "via AS largest"), "source"
    )
    smaller_hub_routes = (
        members.filter("via <> largest")
        .select("hub_set", "largest", "via")
        .join(second_hops, "via")
    )
    largest_hub_candidates = _join_top_ranked(
        hub_sets, largest_hub_edges, ["via"], "hub_set"
    )
    route_counts = (
        smaller_hub_routes.selectExpr(
            "hub_set", "largest AS via", "target", "1 AS n_smaller"
        )
        .union(largest_hub_candidates.selectExpr("hub_set", "via", "target", "0"))
        .groupBy("hub_set", "via", "target")
        .agg(F.sum("n_smaller").alias("n_smaller"))
    )
    route_counts = _skewed_left_join(
        route_counts, largest_hub_lookup, ["via", "target"], "hub_set"
    )
    route_counts = route_counts.selectExpr(
        "hub_set", "target", "n_smaller + zeroifnull(n_largest) AS n_busy"
    )
    ranked = _with_group_rank(route_counts, ["hub_set"], [desc("n_busy"), "target"])

    top_pairs = _join_top_ranked(sources, ranked, ["hub_set"], "source").select(
        _PAIR_KEYS
    )
    pairs = non_hub_routes.join(top_pairs, _PAIR_KEYS, "full").join(
        sources, "source", "left"
    )
    pairs = _skewed_left_join(
        pairs, ranked.drop("n_better"), ["hub_set", "target"], "source"
    )
    pairs = _skewed_left_join(pairs, largest_hub_lookup, ["via", "target"], "source")
    total_expr = "zeroifnull(n_routes) + coalesce(n_busy, n_largest, 0) AS n_routes"
    return pairs.selectExpr(*_PAIR_KEYS, total_expr)


def _with_group_rank(rows: DataFrame, keys: list[str], order: Order) -> DataFrame:
    """Add each row's zero-based rank within its group as `n_better`."""
    with_ones = rows.withColumn("one", lit(1))
    ranked = with_preceding_aggregates(
        with_ones, keys, order, {"n_better": (F.sum, "one")}
    )
    return materialize(ranked.fillna(0, "n_better").drop("one"), "hub-routes")


def _join_top_ranked(
    left: DataFrame, ranked: DataFrame, keys: list[str], id_column: str
) -> DataFrame:
    """Join each row of `left` to the top `depth` rows of its group in `ranked`."""
    ranks = explode(sequence(lit(0), col("depth") - 1)).alias("n_better")
    exploded = left.select(id_column, *keys, ranks)
    return _skewed_left_join(exploded, ranked, [*keys, "n_better"], id_column).dropna(
        subset="target"
    )


def _skewed_left_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], salt_by: str
) -> DataFrame:
    """Left join `rows` to `lookup`, salting skewed join keys."""
    rows = materialize(rows, "hub-questions")
    key_counts = rows.groupBy(keys).agg(count("*").alias("n_rows"))
    return salted_join(rows, lookup, keys, [salt_by], "left", key_counts)
