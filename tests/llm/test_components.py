import random
from collections import Counter
from itertools import combinations, product

import pyarrow as pa

from tests.llm.corpus import find_connected_components, min_ids_by_group
from tickplay.llm.components import connected_components
from tickplay.llm.tiles import partition_into_tiles, read_tiles


def test_finds_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(2000), 2000)
    edges = list(zip(nodes[:700], nodes[1:700]))
    edges += [(nodes[700], leaf) for leaf in nodes[701:1400]]
    edges += [tuple(rng.choices(nodes[1400:], k=2)) for _ in range(250)]
    ids = rng.sample(range(-5000, 5000), 2000)
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, root long"),
        spark.createDataFrame(list(enumerate(ids)), "node long, least_id long"),
    ).select("node", "component_id")
    connected_nodes = {node for edge in edges if edge[0] != edge[1] for node in edge}
    expected = min_ids_by_group(ids, find_connected_components(2000, edges))
    assert sorted(map(tuple, components_df.collect())) == [
        (node, expected[node]) for node in sorted(connected_nodes)
    ]


def test_tiles_are_bounded_and_cover_each_candidate_pair_once(spark):
    rows = [(node, 0, 7 if node < 120 else None) for node in range(200)]
    rows += [(node, 1, None) for node in range(5)] + [
        (node, 2, 7) for node in range(100)
    ]
    tiled_df = partition_into_tiles(
        spark.createDataFrame(rows, "node long, cell int, clique int"), ["cell"], 20
    )
    pair_counts = Counter()
    for tiles in read_tiles(
        iter(pa.Table.to_batches(tiled_df.toArrow(), 17)), ["cell"]
    ):
        members = list(
            zip(tiles.rows["cell"].to_pylist(), tiles.rows["node"].to_pylist())
        )
        for start, middle, stop, is_diagonal in zip(*tiles[1:]):
            assert stop - start <= 70
            low = members[start:middle]
            high = members[middle:stop]
            pair_counts.update(
                map(
                    frozenset,
                    combinations(low, 2) if is_diagonal else product(low, high),
                )
            )
    assert pair_counts == {
        frozenset([(left[1], left[0]), (right[1], right[0])]): 1
        for left, right in combinations(rows, 2)
        if left[1] == right[1] and not left[2] == right[2] == 7
    }
