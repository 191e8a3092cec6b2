import heapq
import random
from collections import Counter, defaultdict

import pytest

from tests.sql_checks import query_archive
from tests.support import collect_sorted_rows
from tripwell.jobs.expected import with_shared_definitions
from tripwell.jobs.routes import zone_flow_rank, zone_travel_times
from tripwell.operators.graphs import shortest_paths, stationary_distribution
from tripwell.session import create_small_dataframe

NODES_SQL = "SELECT location_id FROM zones WHERE service_zone IS NOT NULL"


def reference_pagerank(
    nodes: list[int], edges: dict[tuple[int, int], int], damping: float
) -> dict[int, float]:
    out_weights = Counter()
    for (source, _), weight in edges.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        next_scores = dict.fromkeys(
            nodes, (1 - damping + damping * dangling_mass) / len(nodes)
        )
        for (source, target), weight in edges.items():
            next_scores[target] += (
                damping * scores[source] * weight / out_weights[source]
            )
        scores = next_scores
    return scores


def dijkstra(edges: dict[tuple[int, int], int]) -> list[tuple]:
    adjacency = defaultdict(list)
    for (source, target), weight in edges.items():
        adjacency[source].append((target, weight))
    paths = []
    for start in list(adjacency):
        distances, queue = {}, [(0, start)]
        while queue:
            distance, node = heapq.heappop(queue)
            if node not in distances:
                distances[node] = distance
                for target, weight in adjacency[node]:
                    heapq.heappush(queue, (distance + weight, target))
        paths += [
            (start, end, length, edges.get((start, end)))
            for end, length in distances.items()
            if length
        ]
    return sorted(paths)


def create_graph_dfs(spark, nodes, edges):
    edge_rows = [(*pair, weight) for pair, weight in edges.items()]
    return (
        create_small_dataframe(spark, [(node,) for node in nodes], "node bigint"),
        create_small_dataframe(
            spark, edge_rows, "source bigint, target bigint, weight bigint"
        ),
    )


@pytest.mark.parametrize("size", [12, 3000])
def test_pagerank_handles_self_loops_dangling_and_isolated_nodes(spark, size):
    rng = random.Random(1)
    nodes = list(range(size))
    pairs = (
        (rng.randrange(size * 2 // 3), rng.randrange(size - 2)) for _ in range(size * 4)
    )
    edges = {pair: rng.randint(1, 9) for pair in pairs}
    scores_df = stationary_distribution(*create_graph_dfs(spark, nodes, edges), 0.85)
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(
        reference_pagerank(nodes, edges, 0.85), abs=1e-10
    )


def test_shortest_paths_use_multiple_hops_and_omit_unreachable_pairs(spark):
    edges = {(node, node + 1): 1 for node in range(4)}
    edges |= {(0, 4): 9, (4, 0): 2, (1, 3): 2, (6, 7): 2**63 - 1}
    assert sorted(
        collect_sorted_rows(shortest_paths(create_graph_dfs(spark, [], edges)[1]))
    ) == dijkstra(edges)


def test_empty_graph_has_no_scores_or_paths(spark):
    assert stationary_distribution(*create_graph_dfs(spark, [], {}), 0.85).isEmpty()
    assert shortest_paths(create_graph_dfs(spark, [], {})[1]).isEmpty()


def test_zone_flow_rank_matches_reference_pagerank(spark, archive):
    nodes = [node for (node,) in query_archive(archive, NODES_SQL).fetchall()]
    routes_sql = with_shared_definitions(
        "SELECT pickup_zone, dropoff_zone FROM all_trips"
    )
    trips = [
        route
        for route in query_archive(archive, routes_sql).fetchall()
        if set(route) <= set(nodes)
    ]
    out_counts = Counter(start for start, _ in trips)
    in_counts = Counter(end for _, end in trips)
    assert sorted(collect_sorted_rows(zone_flow_rank(spark, str(archive)))) == [
        (node, out_counts[node], in_counts[node], pytest.approx(score, abs=1e-10))
        for node, score in sorted(
            reference_pagerank(nodes, Counter(trips), 0.85).items()
        )
    ]


def test_zone_travel_times_match_dijkstra(spark, archive):
    median_trip_times = query_archive(
        archive,
        f"""SELECT pulocationid, dolocationid, list_sort(list(trip_time))[(count(*) + 1) // 2]
            FROM fhvhv_trips
            WHERE trip_time > 0 AND pulocationid <> dolocationid
              AND pulocationid IN ({NODES_SQL}) AND dolocationid IN ({NODES_SQL})
            GROUP BY ALL""",
    )
    edges = {
        (source, target): seconds
        for source, target, seconds in median_trip_times.fetchall()
    }
    assert sorted(
        collect_sorted_rows(zone_travel_times(spark, str(archive)))
    ) == dijkstra(edges)
