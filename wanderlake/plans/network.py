"""Graph and geospatial analysis of cities. Orphaned links are ignored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, get, lit, posexplode

from wanderlake.functions.geo import great_circle_km
from wanderlake.operators import graph, views
from wanderlake.operators.nearby import nearest_neighbours
from wanderlake.operators.two_hops import top_two_hop_targets
from wanderlake.sources.schemas import NEAR, NEXT, SIMILAR
from wanderlake.sources.scratch import materialize
from wanderlake.sources.store import Store


def _select_nodes(cities: DataFrame) -> DataFrame:
    return cities.select(col("id_city").alias("node"))


def _top_ranked_nodes(cities: DataFrame, n: int) -> DataFrame:
    return _select_nodes(
        cities.dropna(subset="city_rank").orderBy("city_rank", "id_city").limit(n)
    )


def _materialize_next_links(store: Store) -> DataFrame:
    return materialize(views.links(store, NEXT).drop("id").distinct(), "next-links")


def nearest_cities(
    spark: SparkSession, store_dir: str, k: int = 5, within_km: float = 100.0
) -> DataFrame:
    """Find each geolocated city's `k` nearest neighbours within a radius, flagging Near links."""
    store = Store.open(spark, store_dir)
    locations = views.cities_with_coordinates(store).withColumnRenamed("id_city", "id")
    near_links = store.read("city_relationships").filter(col("type") == NEAR)
    listed = near_links.selectExpr(
        "id_city AS id", "id_related_city AS neighbour", "true AS listed"
    )
    return (
        nearest_neighbours(locations, k, within_km)
        .join(listed.distinct(), ["id", "neighbour"], "left")
        .selectExpr(
            "id AS id_city",
            "position",
            "neighbour AS id_neighbour",
            "distance_km",
            "listed IS NOT NULL AS listed_near",
        )
    )


def two_hop_destinations(spark: SparkSession, store_dir: str, k: int = 5) -> DataFrame:
    """Return each city's top `k` destinations by number of two-hop Next paths.

    Destinations that already have a direct Next link from the city are excluded.
    """
    return top_two_hop_targets(
        _materialize_next_links(Store.open(spark, store_dir)), k
    ).selectExpr(
        "source AS id_city", "position", "target AS id_destination", "n_routes"
    )


def near_regions(spark: SparkSession, store_dir: str) -> DataFrame:
    """Find travel regions as connected components of Near links, labelled by minimum city id."""
    store = Store.open(spark, store_dir)
    labels = graph.connected_components(
        _select_nodes(views.cities(store)), views.links(store, NEAR)
    )
    regions = graph.with_group_stats(labels)
    return regions.selectExpr(
        "node AS id_city", "least AS region_id", "size AS region_size"
    )


def destination_pagerank(
    spark: SparkSession, store_dir: str, n_steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each city's PageRank and in-degree over Next links."""
    store = Store.open(spark, store_dir)
    edges = _materialize_next_links(store)
    in_degrees = edges.groupBy(col("target").alias("node")).agg(
        count("*").alias("n_incoming")
    )
    ranks = graph.pagerank(_select_nodes(views.cities(store)), edges, n_steps, damping)
    ranked = ranks.join(in_degrees, "node", "left").fillna(0, "n_incoming")
    return ranked.withColumnRenamed("node", "id_city")


def hops_from_top_cities(
    spark: SparkSession, store_dir: str, n_starts: int = 10
) -> DataFrame:
    """Return each city's minimum hop count and nearest seed, using the top-ranked cities as seeds.

    Both are null for unreachable cities. Ties between seeds are broken by the lowest id.
    """
    store = Store.open(spark, store_dir)
    cities = views.cities(store)
    seeds = sorted(row["node"] for row in _top_ranked_nodes(cities, n_starts).collect())
    seed_ids = lit(seeds).cast("array<bigint>")

    # Encode cost as hops * n_starts + seed index, so paths sort by hop count and then by seed.
    seed_nodes = spark.range(1, numPartitions=1).select(
        posexplode(seed_ids).alias("cost", "node")
    )
    edges = views.links(store, NEAR, NEXT, SIMILAR)
    edges = edges.withColumn("length", lit(n_starts).cast("bigint"))
    path_costs = graph.shortest_path_costs(edges, seed_nodes)
    return (
        _select_nodes(cities)
        .join(path_costs, "node", "left")
        .select(
            col("node").alias("id_city"),
            expr(f"cost div {n_starts}").cast("int").alias("hops"),
            get(seed_ids, (col("cost") % n_starts).cast("int")).alias("id_start"),
        )
    )


def shortest_trips(spark: SparkSession, store_dir: str) -> DataFrame:
    """Compute shortest-path distances in km over links from the top-ranked geolocated city."""
    store = Store.open(spark, store_dir)
    cities = views.cities_with_coordinates(store)
    links = store.read("city_relationships").filter(
        col("type").isin(NEAR, NEXT, SIMILAR)
    )
    edges = links.selectExpr(
        "id_city AS source", "id_related_city AS target"
    ).distinct()
    for end in edges.columns:
        edges = edges.join(
            cities.selectExpr(f"id_city AS {end}", f"place AS {end}_place"), end
        )
    distance_km = great_circle_km(col("source_place"), col("target_place"))
    edges = edges.withColumn("length", distance_km)
    seed_node = _top_ranked_nodes(cities, 1).withColumn("cost", lit(0.0))
    path_costs = graph.shortest_path_costs(edges, seed_node)
    return path_costs.selectExpr("node AS id_city", "cost AS distance_km")


def similar_city_communities(
    spark: SparkSession, store_dir: str, n_steps: int = 10
) -> DataFrame:
    """Detect communities by label propagation, treating Similar links as undirected edges."""
    store = Store.open(spark, store_dir)
    nodes = _select_nodes(views.cities(store))
    edges = views.links(store, SIMILAR)
    communities = graph.with_group_stats(graph.label_propagation(nodes, edges, n_steps))
    return communities.selectExpr(
        "node AS id_city", "label AS community_id", "size AS community_size"
    )
