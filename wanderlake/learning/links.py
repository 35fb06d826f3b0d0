"""Link prediction between cities, based on their existing links and score profiles."""

from operator import call

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    log1p,
    sequence,
    signum,
    sqrt,
    xxhash64,
    zeroifnull,
    zip_with,
)

from wanderlake.learning.classifier import with_probability
from wanderlake.learning.neighbours import approximate_neighbours
from wanderlake.operators.graph import add_reverse_edges
from wanderlake.operators.ranking import top_per_group, with_position
from wanderlake.operators.skew import salted_join
from wanderlake.operators.two_hops import HUB_DEGREE_THRESHOLD
from wanderlake.session import run_concurrently, ensure_parallelism
from wanderlake.sources.scratch import materialize

_EDGE_KEYS = ["source", "target"]


def _popular_candidates(cities: DataFrame, links: DataFrame, k: int) -> DataFrame:
    """Pair each source with enough of the top cities by in-degree to leave `k` eligible targets."""
    popularity = cities.select(col("id").alias("target")).union(links.select("target"))
    ranked, _ = with_position(
        popularity.groupBy("target").count(), [desc("count"), "target"]
    )
    positions = explode(sequence(lit(1), col("count") + k + 1)).alias("position")
    source_positions = links.groupBy("source").count().select("source", positions)
    key_counts = source_positions.groupBy("position").agg(count("*").alias("n_rows"))
    return salted_join(
        source_positions, ranked, ["position"], ["source"], counts=key_counts
    ).select(_EDGE_KEYS)


def _similar_candidates_via_hubs(
    hub_edges: DataFrame, profiles: DataFrame, k: int
) -> DataFrame:
    """Pair each neighbour of a hub with the `k` most similar cities in each of its groups.

    Cities are grouped (`circle`) by each hub and by their full set of hubs. Extra coordinates
    separate the groups in vector space, so one nearest neighbour search covers them all.
    Cities without a profile all score the same, so any `k` of them can represent their group.
    """
    hub_hash = xxhash64("via")
    hub_sets = hub_edges.groupBy("source").agg(bit_xor(hub_hash))
    members = (
        hub_edges.select("source", hub_hash.alias("circle")).union(hub_sets).distinct()
    )
    members = members.join(
        profiles.selectExpr("id AS source", "vector"), "source", "left"
    )
    group_coords = array(
        *(xxhash64("circle", lit(axis)) / 2.0**50 for axis in range(3))
    )
    search_columns = {
        "id": xxhash64("circle", "source"),
        "vector": concat("vector", group_coords),
    }
    members = materialize(members.withColumns(search_columns), "circles")

    similar = (
        approximate_neighbours(
            members.dropna(subset="vector").select("id", "vector"), k
        )
        .join(members.select("id", "source"), "id")
        .join(members.selectExpr("id AS neighbour", "source AS target"), "neighbour")
    )
    targets = members.selectExpr(
        "circle", "source AS target", "vector IS NULL AS is_blank"
    )
    representatives = top_per_group(targets, ["circle", "is_blank"], ["target"], k)
    group_sizes = members.groupBy("circle").agg(count("*").alias("n_rows"))
    fallback = salted_join(
        members, representatives, ["circle"], ["source"], counts=group_sizes
    )
    return similar.select(_EDGE_KEYS).union(
        fallback.filter("is_blank OR vector IS NULL").select(_EDGE_KEYS)
    )


def _generate_candidates(
    cities: DataFrame, links: DataFrame, profiles: DataFrame, k: int, hub_degree: int
) -> DataFrame:
    """Return candidate pairs with exact `n_routes`, `is_returned`, and a `label` of 1 if linked."""
    neighbours = materialize(add_reverse_edges(links).distinct(), "neighbours")
    degrees = neighbours.groupBy(col("target").alias("via")).agg(
        count("*").alias("n_rows")
    )
    hubs = materialize(degrees.filter(col("n_rows") > hub_degree), "hubs")
    edges = ensure_parallelism(neighbours).selectExpr("source", "target AS via")
    edges = materialize(salted_join(edges, hubs, ["via"], ["source"], "left"), "steps")
    hub_edges, non_hub_edges = (
        edges.filter(f"n_rows IS {n} NULL").drop("n_rows") for n in ("NOT", "")
    )
    has_hubs = not hubs.isEmpty()

    strategies = [
        lambda: approximate_neighbours(profiles, k)
        .select("id", "neighbour")
        .toDF(*_EDGE_KEYS),
        lambda: _popular_candidates(cities, links, k),
        *(
            [lambda: _similar_candidates_via_hubs(hub_edges, profiles, 2 * k)]
            if has_hubs
            else []
        ),
    ]
    two_hop_paths = non_hub_edges.join(
        non_hub_edges.withColumnRenamed("source", "target"), "via"
    )
    candidates = two_hop_paths.selectExpr(*_EDGE_KEYS, "1 AS n_routes")
    reverse_links = links.selectExpr(
        "target AS source", "source AS target", "1 AS is_returned"
    )
    for new_pairs in (
        reverse_links,
        *run_concurrently(links.sparkSession, call, strategies),
    ):
        candidates = candidates.unionByName(new_pairs, allowMissingColumns=True)
    pairs = (
        candidates.join(links.select("source").distinct(), "source")
        .filter(col("source") != col("target"))
        .groupBy(_EDGE_KEYS)
        .agg(
            count("n_routes").alias("n_routes"),
            F.max("is_returned").alias("is_returned"),
        )
    )
    if has_hubs:
        pairs = materialize(pairs, "pairs")
        second_hops = hub_edges.withColumnRenamed("source", "target")
        hub_paths = pairs.join(hub_edges, "source").join(second_hops, ["via", "target"])
        hub_counts = hub_paths.groupBy(_EDGE_KEYS).count()
        n_routes = col("n_routes") + zeroifnull("count")
        pairs = (
            pairs.join(hub_counts, _EDGE_KEYS, "left")
            .withColumn("n_routes", n_routes)
            .drop("count")
        )
    return pairs.join(links.withColumn("label", lit(1)), _EDGE_KEYS, "left").fillna(0)


def suggest_links(
    cities: DataFrame,
    links: DataFrame,
    profiles: DataFrame,
    k: int,
    hub_degree: int = HUB_DEGREE_THRESHOLD,
) -> DataFrame:
    """Return `k` new `target`s for each `source` in `links`, with a `probability` and `position`.

    `cities` needs an `id`, and `profiles` an `id` and a `vector`. A logistic regression predicts
    links from common neighbours, the presence of a reverse link and the distance between profiles.
    No feature depends on the pair's own link, so training on known links does not leak the label.

    Candidates are all cities that share a neighbour with the source or link to it, its `k` most
    similar cities and the most linked cities. Through a hub (degree above `hub_degree`), only the
    most similar cities are considered, so the candidate count is linear in the hub's degree.
    """
    links = materialize(links.select(_EDGE_KEYS).distinct(), "links")
    pairs = materialize(
        _generate_candidates(cities, links, profiles, k, hub_degree), "pairs"
    )
    sources, targets = (
        profiles.select("id", "vector").toDF(key, f"{key}_vector") for key in _EDGE_KEYS
    )
    # The most linked cities are candidates for every source, which skews the join on target.
    target_counts = pairs.groupBy("target").agg(count("*").alias("n_rows"))
    pairs = salted_join(pairs, targets, ["target"], ["source"], "left", target_counts)
    pairs = pairs.join(sources, "source", "left")

    squared_diffs = zip_with(
        "source_vector", "target_vector", lambda a, b: (a - b) * (a - b)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    pairs = pairs.select(
        *_EDGE_KEYS, "label", "n_routes", "is_returned", distance.alias("distance")
    )
    features = array(
        log1p("n_routes"),
        signum("n_routes"),
        col("is_returned").cast("double"),
        coalesce("distance", lit(0.0)),
        col("distance").isNull().cast("double"),
    )
    pairs = materialize(pairs, "candidates").withColumn(
        "features", array_to_vector(features)
    )
    unlinked = pairs.filter(col("label") == 0)
    scored = with_probability(
        unlinked, pairs.withColumn("weight", lit(1.0)), regularisation=1e-4
    )
    top_k = top_per_group(scored, ["source"], [desc("probability"), "target"], k)
    return top_k.select(*_EDGE_KEYS, "probability", "position")
