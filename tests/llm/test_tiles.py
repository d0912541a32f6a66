import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

from shelfmate.llm.components import label_components
from shelfmate.llm.kernels.tiles import ON_BOTH
from shelfmate.llm.tiles import assign_tiles
from tests.llm.corpus import reference_connected_components

MEMBERS_SCHEMA = "group bigint, node bigint, label bigint, load int"


def test_labels_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [*pairwise(range(200)), *pairwise(rng.sample(range(200, 400), 200))]
    edges += [(599, leaf) for leaf in range(400, 599)] + [
        rng.sample(range(600, 800), 2) for _ in range(120)
    ]
    result = label_components(spark.createDataFrame(edges, "node bigint, other bigint"))
    assert dict(result.frame.collect()) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_tiles_have_bounded_size_and_cover_each_unresolved_pair_once(shuffling_spark):
    members = [(1, node, 0 if node < 600 else None, 1) for node in range(630)] + [
        (2, node, 0, 1) for node in range(99)
    ]
    tiles = defaultdict(list)
    for member in assign_tiles(
        shuffling_spark.createDataFrame(members, MEMBERS_SCHEMA), 20
    ).collect():
        tiles[member.tile].append(member)
    pairs = (pair for tile in tiles.values() for pair in combinations(sorted(tile), 2))
    pair_counts = Counter(
        (a.node, b.node) for a, b in pairs if a.side != b.side or a.side == ON_BOTH
    )
    assert pair_counts == Counter(
        (a, b) for a, b in combinations(range(630), 2) if b >= 600
    )
    assert max(map(len, tiles.values())) < 70
