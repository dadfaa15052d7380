import itertools
import random

import pytest

from tabulith.operators.cooccurrence import frequent_pairs
from tabulith.operators.graph import (
    NeighbourPattern,
    RelationshipPattern,
    PropertyGraph,
    node,
)
from tests.comparing import assert_rows

SCHEMA = """element_id bigint, kind string, node_labels array<string>, node_name string, rel_type string,
    start_id bigint, end_id bigint, note string"""


def make_membership_link():
    return RelationshipPattern(node("Recipe"), "IN", node("Collection"))


@pytest.fixture
def graph(frame):
    nodes = [
        (1, ["Recipe"], "stew"),
        (2, ["Special", "Recipe"], "soup"),
        (3, ["Collection"], "winter"),
        (4, None, "bare"),
    ]
    edges = [
        (10, "IN", 1, 3),
        (11, "IN", 1, 3),
        (12, "IN", 1, 99),
        (2**63 - 1, "LIKES", 3, 1),
    ]
    return PropertyGraph.from_elements(
        frame(
            SCHEMA,
            *[
                (element_id, "node", labels, name, None, None, None, None)
                for element_id, labels, name in nodes
            ],
            *[
                (element_id, "relationship", None, None, *edge, "old")
                for element_id, *edge in edges
            ],
        )
    )


def get_links(graph):
    return graph.relationships.filter("rel_type <> 'LIKES'").select(
        "rel_type", "start_id", "end_id", "note"
    )


def test_parallel_relationships_multiply_bindings(graph):
    pattern = [
        NeighbourPattern("IN", node("Collection")),
        NeighbourPattern("IN"),
        NeighbourPattern("LIKES", node(name="winter"), incoming=True),
    ]
    assert_rows(
        graph.match(node("Recipe"), {"star": pattern}).select("element_id", "bindings"),
        [(1, 6)],
    )


def test_merge_sets_properties_only_on_existing_relationships(graph):
    merged = graph.merge(make_membership_link(), {"note": "seen"})
    existing_rows = [("IN", 1, 3, "seen"), ("IN", 1, 3, "seen"), ("IN", 1, 99, "old")]
    assert_rows(get_links(merged), [*existing_rows, ("IN", 2, 3, None)])
    assert_rows(
        get_links(merged.merge(make_membership_link(), {"note": "seen"})),
        [*existing_rows, ("IN", 2, 3, "seen")],
    )


def test_rename_deduplicates_parallel_relationships_and_is_idempotent(graph):
    renamed = graph.rename(make_membership_link(), "OF").rename(
        make_membership_link(), "OF"
    )
    assert_rows(get_links(renamed), [("OF", 1, 3, None), ("IN", 1, 99, "old")])


def test_new_ids_are_unique_when_max_bigint_is_in_use(graph, frame):
    extended = graph.add_nodes(
        frame("node_labels array<string>", (["Collection"],), (["Recipe"],))
    ).connect(make_membership_link())
    ids = [row.element_id for row in extended.elements().collect()]
    assert len(ids) == len(set(ids)) == 8 + 2 + 3 * 2


def test_add_label_does_not_duplicate_labels(graph):
    labelled_df = graph.add_label(
        node(name="bare") | node(name="soup"), "Special"
    ).nodes.filter(node("Special"))
    assert_rows(
        labelled_df.select("node_labels"), [(["Special"],), (["Special", "Recipe"],)]
    )


def test_detach_delete_removes_node_and_its_relationships(graph):
    remaining = graph.detach_delete(graph.nodes.filter(node(name="stew")))
    assert_rows(remaining.elements().select("element_id"), [(2,), (3,), (4,)])


def test_frequent_pairs_are_exact_when_baskets_exceed_block_size(frame, like_a_cluster):
    rng = random.Random(0)
    baskets = [
        set(rng.sample(range(40), size)) for size in [40, 30, 25, 12, 9, *[3] * 60]
    ]
    owners = [set(rng.sample(range(9), rng.randrange(3))) for _ in baskets]
    expected = []
    for pair in itertools.combinations(range(40), 2):
        basket_ids = [
            index for index, basket in enumerate(baskets) if basket.issuperset(pair)
        ]
        if len(basket_ids) >= 3:
            expected.append(
                (
                    *pair,
                    len(basket_ids),
                    len(set().union(*[owners[index] for index in basket_ids])),
                )
            )

    def make_df_with_duplicates(column, groups):
        rows = [(index, value) for index, group in enumerate(groups) for value in group]
        return frame(f"basket int, {column} int", *rows, *rows)

    assert_rows(
        frequent_pairs(
            make_df_with_duplicates("item", baskets),
            make_df_with_duplicates("owner", owners),
            3,
            block_size=8,
        ),
        expected,
    )
