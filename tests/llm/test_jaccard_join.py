"""Tests for the trie-based Jaccard join, using brute-force pairwise comparison as the reference."""

import random
import string
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import explode

from hazelot.llm import jaccard_join, queries
from hazelot.llm.components import connected_components
from hazelot.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    count_similar_documents,
    find_similar_pairs,
    find_similarity_components,
)
from hazelot.llm.set_trie import OrderedSet, SetTrie
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    documents_from_texts,
    prose,
    with_clashing_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    create_df,
    read_table_rows,
    collect_sorted_rows,
)

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, shingle_size):
    words = split_words((text or "").translate(TO_LOWER))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(1, len(words) - shingle_size + 1))
        if words
    }


def links_among(sets, threshold_percent):
    pairs = combinations(enumerate(sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    }


def find_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for i, j in edges:
        low, high = sorted((labels[i], labels[j]))
        labels = [low if label == high else label for label in labels]
    return labels


def expected_components(data, similarity):
    shingle_sets = [shingles(text, similarity.words) for _, text in data]
    labels = find_connected_components(
        len(data), links_among(shingle_sets, similarity.percent)
    )
    for (doc_id, _), doc_shingles, label in zip(
        data, shingle_sets, labels, strict=True
    ):
        ids = [
            row[0]
            for row, other_label in zip(data, labels, strict=True)
            if other_label == label
        ]
        component_id = min(set(ids) - {None}, default=None)
        yield {
            "doc_id": doc_id,
            "n_shingles": len(doc_shingles),
            "component_id": component_id,
            "component_size": len(ids),
        }


def make_near_duplicate_texts():
    """Generate near duplicates above and below the similarity threshold.

    Also includes edit chains, texts that share a passage, and texts with few distinct words.
    """
    rng, texts = random.Random(1), []
    for seed in range(4):
        base_text = prose(seed, 6 + 4 * seed)
        texts += [
            base_text,
            base_text.upper(),
            *(replace_random_words(base_text, f"{seed} {n}", n % 5) for n in range(25)),
        ]
    for step in range(20):
        texts.append(replace_random_words(texts[-1], step, 2))
    texts += [f"{prose(50, 10)} {prose(60 + n, n % 4)}" for n in range(30)]
    return texts + [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(60)]


@pytest.mark.parametrize("percent", [30, 60, 85, 100])
def test_trie_pairs_match_brute_force(percent):
    rng = random.Random(percent)
    weights = [rng.randint(1, 5) for _ in range(8)]
    ordered_sets, reference_sets = [], []
    for set_id in range(150):
        runs, num_unique = sorted(rng.sample(range(8), rng.randint(1, 8))), rng.choice(
            [0, 0, 1, 4]
        )
        reference_sets.append(
            {(run, n) for run in runs for n in range(weights[run])}
            | {(-1 - set_id, n) for n in range(num_unique)}
        )
        ordered_sets.append(
            OrderedSet(
                set_id, len(reference_sets[-1]), runs, [weights[run] for run in runs]
            )
        )
    trie = SetTrie(ordered_sets, percent)
    edges = links_among(reference_sets, percent)
    actual = sorted(
        (*sorted((a.name, b.name)), overlap) for a, b, overlap in trie.pairs()
    )
    assert actual == sorted(
        (i, j, len(reference_sets[i] & reference_sets[j])) for i, j in edges
    )
    spanning_edges = [(a.name, b.name) for a, b, _ in trie.spanning_pairs()]
    labels = find_connected_components(150, edges)
    assert find_connected_components(150, spanning_edges) == labels and len(
        spanning_edges
    ) == 150 - len(set(labels))


@pytest.mark.parametrize(
    "similarity",
    [Similarity(4, 85, block_sets=2), Similarity(5, 80), Similarity(2, 50, 7)],
)
def test_components_match_brute_force(spark, similarity):
    data = [*EDGE_CASE_ROWS, *enumerate(make_near_duplicate_texts(), 100)]
    components_df = find_similarity_components(
        with_clashing_columns(documents(spark, data)), similarity
    )
    assert_same_rows(components_df, list(expected_components(data, similarity)))


def test_pairs_and_membership_cover_all_edges_including_at_threshold(spark):
    words = [f"w{n}" for n in range(24)]
    texts = [
        " ".join(words[:count]) for count in (20, 23, 24)
    ] + make_near_duplicate_texts()
    pairs_df, members_df = find_similar_pairs(
        documents_from_texts(spark, texts), Similarity(4, 85, block_sets=5)
    )
    set_id_by_doc = dict(collect_sorted_rows(members_df))
    jaccard_by_set_pair = {
        (a, b): jaccard for a, b, jaccard in collect_sorted_rows(pairs_df)
    }
    set_ids_by_doc_pair = {
        (i, j): tuple(sorted({set_id_by_doc[i], set_id_by_doc[j]}))
        for i, j in combinations(range(len(texts)), 2)
    }
    actual = {
        pair
        for pair, set_ids in set_ids_by_doc_pair.items()
        if len(set_ids) == 1 or set_ids in jaccard_by_set_pair
    }
    assert actual == links_among([shingles(text, 4) for text in texts], 85)
    assert (
        jaccard_by_set_pair[set_ids_by_doc_pair[0, 1]] == 0.85 and (0, 2) not in actual
    )


def test_link_counts_include_exact_and_near_duplicates(spark):
    data = [*EDGE_CASE_ROWS, *enumerate(make_near_duplicate_texts(), 100)]
    degrees = Counter(
        node
        for edge in links_among([shingles(text, 5) for _, text in data], 80)
        for node in edge
    )
    counts_df = count_similar_documents(
        with_clashing_columns(documents(spark, data)), Similarity(block_sets=9)
    )
    expected = [
        {"doc_id": doc_id, "n_links": degrees[index]}
        for index, (doc_id, _) in enumerate(data)
    ]
    assert_same_rows(counts_df.drop("set_id"), expected)


def test_search_cost_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    def search_spy(neighbours, tiles, *args, original_search=jaccard_join._search):
        tile_sizes.extend(
            Counter(
                collect_sorted_rows(neighbours.select("hub", explode(tiles)))
            ).values()
        )
        return original_search(neighbours, tiles, *args)

    tile_sizes = []
    texts = [replace_random_words(prose(1, 20), n, 1) for n in range(1500)]
    monkeypatch.setattr(jaccard_join, "_search", search_spy)
    components_df = find_similarity_components(
        documents_from_texts(spark, texts), Similarity(block_sets=50)
    )
    assert collect_sorted_rows(
        components_df.select("component_id", "component_size").distinct()
    ) == [(0, 1500)]
    assert max(tile_sizes) <= 100 and sum(tile_sizes) <= 2 * 1500


def test_keeps_one_row_per_near_duplicate_group(spark):
    data = [
        *EDGE_CASE_ROWS,
        (20, replace_random_words(prose(7, 3000), 1, 100)),
        (0, f"{prose(8)} More."),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, data))
    )
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, 1, 2, 3, 4, 6, 7, 9, 9, None, -(2**62)]
    )


def test_empty_input_returns_no_components(spark):
    assert find_similarity_components(documents(spark, [])).collect() == []


def test_empty_input_returns_no_link_counts(spark):
    assert count_similar_documents(documents(spark, [])).collect() == []


def test_connected_components_handles_graph_exceeding_per_task_limit(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(200, n) for n in range(201, 300)]
        + [(400, 401), (500, 500)]
    )
    actual = collect_sorted_rows(
        connected_components(
            create_df(spark, "a bigint, b bigint", edges), links_per_task=60
        )
    )
    nodes_by_component = {
        component: [node for node, other in actual if other == component]
        for _, component in actual
    }
    assert sorted(nodes_by_component.values()) == [
        list(range(151)),
        list(range(200, 300)),
        [400, 401],
    ]


def test_query_labels_components_with_smallest_doc_id(spark, sample_dir):
    data = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sample_dir, "documents")
    ]
    expected = list(expected_components(data, Similarity(4, 85)))
    assert_same_rows(queries.near_duplicate_components(spark, sample_dir), expected)
