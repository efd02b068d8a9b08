"""Compare graph and similarity operators with brute-force results on inputs with hubs, chains and ties."""

import itertools
import random

import pytest

from reelmill.operators import bipartite, components, cooccurrence, similarity
from tests.support import (
    assert_rows_equal,
    assert_scalable,
    create_df,
    collect_sorted_rows,
)


def test_connected_components_of_long_chain_star_and_isolated_pairs(spark):
    chain = list(range(150))
    random.Random(5).shuffle(chain)
    edges = [
        *itertools.pairwise(chain),
        *[(1_000, 1_001 + leaf) for leaf in range(200)],
        (-1, -2),
        (-2, -1),
        (-3, -3),
    ]
    labels = components.connected_components(
        create_df(spark, [*edges, (7, None)], "a INT, b INT"), "a", "b"
    )
    nodes_by_component = {}
    for node, component in collect_sorted_rows(labels):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-2, -1],
        list(range(150)),
        list(range(1_000, 1_201)),
    ]


@pytest.mark.parametrize(
    ("iterations", "broadcast_limit"), [(0, 0), (3, 0), (4, 0), (3, 10_000)]
)
def test_page_rank_matches_synchronous_power_iteration(
    spark, like_a_cluster, monkeypatch, iterations, broadcast_limit
):
    monkeypatch.setattr(bipartite, "MAX_BROADCAST_BYTES", broadcast_limit)
    edges = [("star", film) for film in "abcdef"] + [
        ("extra", "a"),
        ("pair", "a"),
        ("pair", "b"),
        ("lone", "g"),
    ]
    directed_edges = edges + [(film, person) for person, film in edges]
    degree = {
        node: sum(source == node for source, _ in directed_edges)
        for node, _ in directed_edges
    }
    score = dict.fromkeys(degree, 1.0)
    for _ in range(iterations):
        score = {
            node: 0.15
            + 0.85
            * sum(
                score[source] / degree[source]
                for source, target in directed_edges
                if target == node
            )
            for node in degree
        }
    ranked = bipartite.page_rank(
        create_df(spark, edges * 2, "person STRING, film STRING"),
        "person",
        "film",
        iterations,
    )
    assert_rows_equal(
        ranked, {(person, degree[person], score[person]) for person, _ in edges}
    )


@pytest.mark.parametrize(
    ("min_shared", "count", "hubs"), [(1, 30, 2), (3, 30, 4), (3, 2, 7), (2, 3, 7)]
)
def test_most_similar_matches_brute_force_with_hubs_and_tiling(
    spark, like_a_cluster, monkeypatch, min_shared, count, hubs
):
    monkeypatch.setattr(cooccurrence, "HUB_COUNT", hubs)
    monkeypatch.setattr(cooccurrence, "TILE_SIDE", 5)
    rng = random.Random(min_shared)
    degrees = [40, 40, 35, 30, 25, 20, 12, *[rng.randrange(1, 5) for _ in range(60)]]
    edges = [
        (item, member)
        for member, degree in enumerate(degrees)
        for item in rng.sample(range(40), degree)
    ]
    members_by_item = {
        item: {member for other, member in edges if other == item} for item in range(40)
    }
    expected = []
    for item, members in members_by_item.items():
        scored = [
            (
                -len(members & other_members) / len(members | other_members),
                other,
                len(members & other_members),
            )
            for other, other_members in members_by_item.items()
        ]
        top_matches = sorted(
            entry for entry in scored if entry[1] != item and entry[2] >= min_shared
        )[:count]
        expected += [
            (item, rank, other, shared, -score)
            for rank, (score, other, shared) in enumerate(top_matches, 1)
        ]

    df = create_df(
        spark, [*edges, *edges[:9], (None, 1), (1, None)], "film INT, fan INT"
    )
    neighbors = cooccurrence.most_similar(df, "film", "fan", min_shared, count)
    assert_scalable(neighbors)
    assert_rows_equal(neighbors, expected)


@pytest.mark.parametrize("threshold", [0.4, 0.7, 1.0])
def test_similar_texts_match_brute_force(spark, like_a_cluster, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "PARTNERS_PER_SLICE", 3)
    rng = random.Random(9)

    def generate_texts():
        return {
            (rng.randrange(2), "".join(rng.choices("ab", k=rng.randrange(11))))
            for _ in range(90)
        }

    def get_trigrams(text):
        return {text[start : start + 3] for start in range(len(text) - 2)}

    left, right = generate_texts(), generate_texts()
    pairs = [
        (block, a, b)
        for block, a in left
        for right_block, b in right
        if block == right_block and get_trigrams(a) & get_trigrams(b)
    ]
    scored = [
        (
            block,
            a,
            b,
            len(get_trigrams(a) & get_trigrams(b))
            / len(get_trigrams(a) | get_trigrams(b)),
        )
        for block, a, b in pairs
    ]
    input_dfs = [
        create_df(
            spark, [*rows, *rows, (0, None), (None, "abab")], "block INT, text STRING"
        )
        for rows in (left, right)
    ]
    assert_rows_equal(
        similarity.similar_texts(*input_dfs, threshold),
        [pair for pair in scored if pair[3] >= threshold],
    )
