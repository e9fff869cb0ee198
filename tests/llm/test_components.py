import random
from itertools import combinations, pairwise

from kerbline.llm.components import (
    EDGE_SCHEMA,
    EDGES_PER_TASK_SETTING,
    connected_components,
)
from kerbline.llm.frames import CountedCheckpoint
from kerbline.llm.linking import link_within_groups
from kerbline.session import settings
from tests.llm.support import find_component_roots, table
from tests.support import assert_rows_equal


def expected_components(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    return [(node, root) for node, root in roots.items() if node != root]


def test_connects_chain_and_star_graphs_across_tasks(spark, as_if_large):
    chain = random.Random(1).sample(range(-500, 500), 400)
    edges = [*pairwise(chain), *((10**12, leaf) for leaf in range(2000, 2400))]
    edges += [(7000, 7000), (8001, 8000), (8000, 8001)]
    with settings(spark, {EDGES_PER_TASK_SETTING: 200}):
        assert_rows_equal(
            connected_components(table(spark, edges, EDGE_SCHEMA)),
            expected_components(edges),
        )
    assert_rows_equal(
        connected_components(table(spark, edges, EDGE_SCHEMA)),
        expected_components(edges),
    )


def test_links_all_similar_pairs_in_multi_block_groups(spark, either_size):
    def make_comparator(payloads):
        values = payloads.to_numpy()
        return lambda index, candidates: abs(values[candidates] - values[index]) <= 1

    rng = random.Random(2)
    values = dict(enumerate([rng.randrange(400) for _ in range(200)] + [77] * 100))
    members = [
        (group, node, 1)
        for node, value in values.items()
        for group in (value // 150, 10 + (value + 75) // 150)
    ]
    actual = link_within_groups(
        CountedCheckpoint(table(spark, members, "group bigint, id bigint, weight int")),
        table(spark, values.items(), "id bigint, payload bigint"),
        make_comparator,
        block_weight=10,
    )
    similar_pairs = [
        (left, right)
        for left, right in combinations(values, 2)
        if abs(values[left] - values[right]) <= 1
    ]
    assert_rows_equal(actual, expected_components(similar_pairs))
