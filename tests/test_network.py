"""Test graph and geospatial jobs against brute-force references, on sample data and edge cases."""

import heapq
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    read_rows,
    write_tables,
)
from wanderlake.operators import graph, two_hops
from wanderlake.operators.two_hops import top_two_hop_targets
from wanderlake.plans import network, network_sql
from wanderlake.sources.scratch import materialize


def read_edges(data_dir, nodes, *types):
    return {
        (link["id_city"], link["id_related_city"])
        for link in read_rows(data_dir, "city_relationships")
        if link["type"] in types and link["id_city"] != link["id_related_city"]
        if link["id_city"] in nodes and link["id_related_city"] in nodes
    }


def read_cities(data_dir):
    return {city["id"]: city for city in read_rows(data_dir, "cities")}


def sort_by_rank(cities):
    ranked = [node for node, city in cities.items() if city["city_rank"] is not None]
    return sorted(ranked, key=lambda node: (cities[node]["city_rank"], node))


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    return adjacency


def dijkstra(edges, starts, cost_fn):
    min_costs = {}
    queue = sorted(starts)
    adjacency = build_adjacency(edges)
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in min_costs:
            min_costs[node] = cost
            for target in adjacency[node]:
                heapq.heappush(queue, (cost_fn(cost, node, target), target))
    return min_costs


def reference_pagerank(nodes, edges, n_steps):
    adjacency = build_adjacency(edges)
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(n_steps):
        contributions = Counter()
        for node, rank in ranks.items():
            for target in (targets := adjacency[node] or nodes):
                contributions[target] += rank / len(targets)
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    return ranks


def reference_label_propagation(nodes, edges, n_steps):
    neighbours = build_adjacency(
        {*edges, *((b, a) for a, b in edges), *zip(nodes, nodes)}
    )
    labels = dict(zip(nodes, nodes))
    for _ in range(n_steps):
        votes = {
            node: Counter(labels[other] for other in neighbours[node]) for node in nodes
        }
        labels = {
            node: max(sorted(counts), key=counts.get) for node, counts in votes.items()
        }
    return labels


def create_graph_dfs(spark, nodes, edges):
    return (
        spark.createDataFrame([(node,) for node in nodes], "node bigint"),
        spark.createDataFrame(sorted(edges), "source bigint, target bigint"),
    )


def test_pagerank(spark, data_dir):
    nodes = list(read_cities(data_dir))
    edges = read_edges(data_dir, set(nodes), 1)
    in_degrees = Counter(target for _, target in edges)
    expected = [
        (n, rank, in_degrees[n])
        for n, rank in reference_pagerank(nodes, edges, 20).items()
    ]
    assert_same_rows(network.destination_pagerank(spark, data_dir), expected)


def test_hops_from_top_cities(spark, data_dir):
    cities = read_cities(data_dir)
    starts = [((0, node), node) for node in sort_by_rank(cities)[:10]]
    edges = read_edges(data_dir, cities, 0, 1, 2)
    min_costs = dijkstra(edges, starts, lambda cost, *_: (cost[0] + 1, cost[1]))
    expected = [(node, *min_costs.get(node, (None, None))) for node in cities]
    assert_same_rows(network.hops_from_top_cities(spark, data_dir), expected)


def test_shortest_trips(spark, data_dir):
    points = {}
    for node, city in (cities := read_cities(data_dir)).items():
        lat, lon = city["latitude"], city["longitude"]
        if None not in (lat, lon) and abs(lat) <= 90 and abs(lon) <= 180:
            lat, lon = math.radians(lat), math.radians(lon)
            cos_lat = math.cos(lat)
            points[node] = (
                cos_lat * math.cos(lon),
                cos_lat * math.sin(lon),
                math.sin(lat),
            )

    def add_edge_distance(km, source, target):
        return km + 2 * 6371 * math.asin(math.dist(points[source], points[target]) / 2)

    start = next(node for node in sort_by_rank(cities) if node in points)
    distances = dijkstra(
        read_edges(data_dir, points, 0, 1, 2), [(0.0, start)], add_edge_distance
    )
    assert_same_rows(network.shortest_trips(spark, data_dir), distances.items())


def test_communities(spark, data_dir):
    nodes = list(read_cities(data_dir))
    labels = reference_label_propagation(nodes, read_edges(data_dir, set(nodes), 2), 10)
    sizes = Counter(labels.values())
    expected = [(node, label, sizes[label]) for node, label in labels.items()]
    assert_same_rows(network.similar_city_communities(spark, data_dir), expected)


@pytest.mark.parametrize(
    "job, alone",
    [
        (network.hops_from_top_cities, [(1, None, None)]),
        (network.shortest_trips, []),
        (network.similar_city_communities, [(1, 1, 1)]),
        (lambda *args: network.destination_pagerank(*args, n_steps=2), [(1, 1.0, 0)]),
    ],
)
def test_jobs_handle_empty_store_and_single_stub_city(spark, tmp_path, job, alone):
    assert job(spark, write_tables(tmp_path / "none")).isEmpty()
    assert_same_rows(
        job(spark, write_tables(tmp_path / "one", cities=[{"name": "Stub"}])), alone
    )


def test_connected_components_on_long_chain_and_star(spark):
    chain = [(n + 1, n) for n in range(2999)]
    star = [(-1, -n) for n in range(2, 1000)]
    labels = graph.connected_components(
        *create_graph_dfs(spark, range(-1000, 3000), chain + star)
    )
    actual = graph.with_group_stats(labels).groupBy("least", "size").count()
    assert_same_rows(actual, [(-1000, 1, 1), (-999, 999, 999), (0, 3000, 3000)])


def test_connected_components_salts_hub_joins(spark, many_partitions):
    stars = [(hub, hub + n) for hub in (0, 1000, 2000) for n in range(1, 600)]
    nodes, edges = create_graph_dfs(
        spark, {n for edge in stars for n in edge} | {-1}, [*stars, (7, 1007)]
    )
    labels = graph.connected_components(nodes, edges, graph.GraphLimits(hub_degree=100))
    assert re.search(r"hashpartitioning\(label#\d+L?, salt#", get_executed_plan(labels))
    actual = graph.with_group_stats(labels).groupBy("least", "size").count()
    assert_same_rows(actual, [(-1, 1, 1), (0, 1200, 1200), (2000, 600, 600)])


@pytest.mark.parametrize("hub_degree", [10, 1000])
def test_iterative_algorithms_above_broadcast_threshold(
    spark, many_partitions, hub_degree
):
    limits = graph.GraphLimits(broadcast_edges=0, hub_degree=hub_degree)
    nodes = list(range(30))
    edges = (
        {(0, n) for n in range(1, 25)} | {(n, n + 1) for n in range(22, 27)} | {(5, 0)}
    )
    nodes_df, edges_df = create_graph_dfs(spark, nodes, edges)

    ranks = graph.pagerank(nodes_df, edges_df, 3, 0.85, limits)
    assert_same_rows(ranks, reference_pagerank(nodes, edges, 3).items())
    labels = graph.label_propagation(nodes_df, edges_df, 3, limits)
    assert_same_rows(labels, reference_label_propagation(nodes, edges, 3).items())
    start_df = spark.createDataFrame([(5, 0)], "node bigint, cost bigint")
    paths = graph.shortest_path_costs(
        edges_df.selectExpr("*", "1 AS length"), start_df, limits
    )
    assert_same_rows(
        paths, dijkstra(edges, [(0, 5)], lambda cost, *_: cost + 1).items()
    )


@pytest.mark.parametrize("skip_linked", [True, False])
def test_two_hops_are_exact_with_high_degree_nodes(spark, many_partitions, skip_linked):
    rng = random.Random(1)
    edges = {(rng.randrange(80), rng.randrange(80)) for _ in range(200)}
    for hub in (3, 40, 77):
        edges |= {(n, hub) for n in rng.sample(range(80), 45)}
        edges |= {(hub, n) for n in rng.sample(range(80), 45)}
    edges = {(a, b) for a, b in edges if a != b}

    actual = top_two_hop_targets(
        create_graph_dfs(spark, [], edges)[1], 5, skip_linked, busy_degree=6
    )
    assert_same_rows(actual, reference_two_hops(edges, skip_linked))


def reference_two_hops(edges, skip_linked=True):
    adjacency = build_adjacency(edges)
    for source in list(adjacency):
        n_paths = Counter(
            target for via in adjacency[source] for target in adjacency[via]
        )
        excluded = {source} | (adjacency[source] if skip_linked else set())
        top_k = sorted(
            n_paths.keys() - excluded, key=lambda target: (-n_paths[target], target)
        )[:5]
        yield from (
            (source, target, n_paths[target], rank)
            for rank, target in enumerate(top_k, 1)
        )


def test_two_hops_scale_linearly_when_every_city_has_its_own_hubs(spark, monkeypatch):
    def materialize_spy(df, label):
        materialized = materialize(df, label)
        n_rows[n_cities] += materialized.count()
        return materialized

    monkeypatch.setattr(two_hops, "materialize", materialize_spy)
    rng, n_rows = random.Random(5), Counter()
    for n_cities in (200, 800):
        cities, minor_hubs = range(100, 100 + n_cities), range(1, 100)
        edges = {(0, city) for city in cities} | {(city, 0) for city in cities}
        edges |= {(hub, -n) for hub in minor_hubs for n in rng.sample(range(1, 60), 8)}
        edges |= {(city, hub) for city in cities for hub in rng.sample(minor_hubs, 2)}
        actual = top_two_hop_targets(
            create_graph_dfs(spark, [], edges)[1], 5, busy_degree=6
        )
        assert_same_rows(actual, reference_two_hops(edges))
    assert n_rows[800] < 4.5 * n_rows[200]


def test_nearest_cities_handles_dense_clusters_poles_and_antimeridian(
    spark, tmp_path, many_partitions
):
    rng = random.Random(2)
    coords = (
        [(48.0, 2.0)] * 40
        + [(90.0, 10.0 * n) for n in range(9)]
        + [(0.0, 180.0), (0, -180.0)]
    )
    coords += [(None, 3.0), (91.0, 0.0), (10.0, 10.0), (10.0, 10.91), (10.899, 10.0)]
    for stddev in (1e-9, 1e-4, 0.5):
        coords += [
            (48 + rng.gauss(0, stddev), 2 + rng.gauss(0, stddev)) for _ in range(60)
        ]
    coords += [
        (rng.uniform(-1, 1), rng.choice((-1, 1)) * rng.uniform(179, 180))
        for _ in range(30)
    ]
    coords += [(-rng.uniform(89, 90), rng.uniform(-180, 180)) for _ in range(30)]
    rng.shuffle(coords)
    cities = [
        {"name": str(n), "latitude": lat, "longitude": lon}
        for n, (lat, lon) in enumerate(coords)
    ]
    data_dir = write_tables(tmp_path, cities=cities)
    assert_matches_sql(
        network.nearest_cities(spark, data_dir), data_dir, network_sql.NEAREST_CITIES
    )
