import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tabulith.llm import near_duplicates, queries
from tabulith.llm.arrays import sizes_to_offsets
from tabulith.llm.components import connected_components
from tabulith.llm.darts import dart_minhash_signatures
from tabulith.llm.near_duplicates import (
    DuplicateSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.comparing import assert_rows, read_table_rows
from tests.llm.corpus import lower_words, generate_words, make_edge_case_rows


def find_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_duplicate_clusters(rows) -> list[tuple]:
    def get_shingle_weights(words):
        counts = Counter(
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        )
        return Counter(
            {shingle: count.bit_length() for shingle, count in counts.items()}
        )

    def is_similar(left, right):
        intersection = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        return 5 * intersection >= 4 * (left.total() + right.total() - intersection)

    sets = {doc_id: get_shingle_weights(lower_words(text)) for doc_id, text in rows}
    roots = find_connected_components(
        sets,
        [
            (a, b)
            for a, b in itertools.combinations(sets, 2)
            if is_similar(sets[a], sets[b])
        ],
    )
    return [(doc_id, roots[doc_id], roots[doc_id] == doc_id) for doc_id, _ in rows]


def replace_random_words(rng, words, num_edits):
    replacements = dict(
        zip(rng.sample(range(len(words)), num_edits), generate_words(rng, num_edits))
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def assign_random_ids(rng, texts):
    return list(zip(rng.sample(range(-500, 10**6), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([9, 1, 0, 0], [1, 9, 0, 0]),
        ([0.3, 2.5, 700, 1], [0.9, 0.5, 400, 0]),
        ([0.5], [0.25]),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(one, other):
    elements = np.tile(np.arange(len(one), dtype=np.uint64), 2)
    offsets = sizes_to_offsets(np.array([len(one)] * 2))
    signatures = dart_minhash_signatures(
        elements, np.array(one + other, float), offsets, 4000
    )
    similarity = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert np.isfinite(signatures).all()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.03
    )


def test_signature_is_independent_of_batch():
    elements = np.arange(5000, dtype=np.uint64)
    weights = np.ones(5000)
    batched = dart_minhash_signatures(elements, weights, np.array([0, 3, 3, 5000]), 64)
    assert (
        batched[0]
        == dart_minhash_signatures(elements[:3], weights[:3], np.array([0, 3]), 64)
    ).all()
    assert np.isinf(batched[1]).all()


def test_connected_components_merge_across_tasks(frame):
    rng = random.Random(0)
    chain = rng.sample(range(100), 40)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 501),
        (501, 500),
        (600, 600),
    ]
    roots = find_connected_components({*itertools.chain(*edges)}, edges)
    result_df = connected_components(frame("a long, b long", *edges), links_per_task=40)
    assert_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.parametrize("crowded_above", [1, 16, 1000])
def test_clusters_match_brute_force(corpus, monkeypatch, crowded_above):
    rng = random.Random(crowded_above)
    base, passage, boundary = (generate_words(rng, size) for size in (150, 60, 44))
    variants = [replace_random_words(rng, base, rng.randint(1, 6)) for _ in range(120)]
    texts = [
        *variants,
        *(replace_random_words(rng, text, 1) for text in variants[:40]),
        base[:100],
        *[variants[0]] * 30,
    ]
    texts += [passage + generate_words(rng, rng.randint(3, 30)) for _ in range(80)]
    chain_start = generate_words(rng, 120)
    texts += itertools.accumulate(
        range(12),
        lambda text, _: replace_random_words(rng, text, 2),
        initial=chain_start,
    )
    # Pairs exactly at the similarity threshold, just below it, and with identical shingles but different weights.
    texts += [
        boundary,
        boundary + generate_words(rng, 10),
        generate_words(rng, 11) + boundary,
        ["la"] * 20,
        ["la"] * 400,
    ]
    rows = assign_random_ids(rng, texts)
    monkeypatch.setattr(near_duplicates, "BLOCK_SIZE", 4)
    result_df = cluster_near_duplicates(
        corpus(rows), DuplicateSettings(crowded_above=crowded_above)
    )
    assert_rows(result_df, brute_force_duplicate_clusters(rows))


def test_large_groups_need_few_comparisons_per_document(
    corpus, monkeypatch, like_a_cluster
):
    def count_comparisons(pairs_df, *args, original=near_duplicates._similar):
        pair_counts.append(pairs_df.count())
        return original(pairs_df, *args)

    rng, pair_counts = random.Random(0), []
    base = generate_words(rng, 150)
    passage = generate_words(rng, 70)
    variants = [replace_random_words(rng, base, 2) for _ in range(1000)]
    shared_prefix_texts = [passage + generate_words(rng, 15) for _ in range(1000)]
    monkeypatch.setattr(near_duplicates, "_similar", count_comparisons)
    clusters_df = cluster_near_duplicates(
        corpus(assign_random_ids(rng, [base, *variants, *shared_prefix_texts]))
    )
    assert Counter(
        size for _, size in clusters_df.groupBy("class_id").count().collect()
    ) == {1001: 1, 1: 1000}
    assert sum(pair_counts) < 5000


def test_deduplicates_edge_case_rows(corpus):
    padded = [
        " ".join(generate_words(random.Random(seed), 40)) + " buy now" * 500
        for seed in (1, 2)
    ]
    rows = [
        *make_edge_case_rows(),
        (50, "TWO words"),
        (51, "no id at all"),
        *enumerate(padded, 52),
    ]
    cluster_ids = {
        row.doc_id: row.class_id
        for row in cluster_near_duplicates(corpus(rows)).collect()
    }
    assert {doc_id: root for doc_id, root in cluster_ids.items() if doc_id != root} == {
        1: 0,
        2: 0,
        50: 4,
    }
    deduplicated_df = drop_near_duplicates(corpus(rows))
    assert deduplicated_df.columns == corpus(rows).columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        {row for row in rows if row[0] not in (1, 2, 50)},
    )


def test_empty_input(corpus):
    assert drop_near_duplicates(corpus([])).isEmpty()


def test_query_matches_brute_force(spark, corpus_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(corpus_data, "documents")
    ]
    assert DuplicateSettings().miss_probability < 1e-5
    assert_rows(
        queries.duplicate_classes(spark, corpus_data),
        brute_force_duplicate_clusters(rows),
    )
