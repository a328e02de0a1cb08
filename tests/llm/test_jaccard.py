"""Tests for the Jaccard similarity join and its connected components."""

from random import Random

import pytest

from mansard.llm import token_groups
from mansard.llm.components import connected_components
from mansard.llm.jaccard import drop_near_duplicates, near_duplicates
from mansard.session import create_local_df
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    apply_random_edits,
    make_documents_df,
    generate_words,
    make_edge_case_texts,
)


def make_near_duplicate_texts() -> dict[int, str | None]:
    """Build near-duplicates around the threshold, a transitive chain and texts sharing a passage."""
    rng = Random(4)
    originals = [generate_words(rng, size) for size in (12, 60, 120, 300)]
    texts = [apply_random_edits(rng, rng.choice(originals), n % 6) for n in range(120)]
    chain_words = generate_words(rng, 200)
    texts += [chain_words[start : start + 90] for start in range(0, 110, 6)]
    passage = generate_words(rng, 80)
    texts += [
        passage + generate_words(rng, size)
        for size in (0, 3, 3, 15, 15, 19, 20, 40, 40)
    ]
    other_passage = generate_words(rng, 80)
    texts += [other_passage + generate_words(rng, 15) for _ in range(3)]
    texts = (
        [" ".join(words) for words in texts]
        + make_edge_case_texts()
        + ["a b c", "A  b\nC", "a b c d"]
    )
    rng.shuffle(texts)
    return {2 * n - 30: text for n, text in enumerate(texts)}


@pytest.mark.parametrize(
    "shingle, percent, group_tokens", [(5, 80, 1 << 17), (2, 55, 1000)]
)
def test_similarity_join_matches_brute_force(spark, shingle, percent, group_tokens):
    texts = make_near_duplicate_texts()
    options = {"shingle": shingle, "percent": percent, "group_tokens": group_tokens}
    actual = collect_by_id(near_duplicates(documents(spark, texts), **options))
    expected = brute_force.cluster_by_jaccard(texts, shingle, percent)
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == expected


def make_bridged_clusters() -> dict[int, str | None]:
    """Extend the near-duplicate texts with two large clusters, a few bridging texts and outliers."""
    rng = Random(7)
    words = generate_words(rng, 190)
    texts = [
        apply_random_edits(rng, words[start : start + 150], n % 5)
        for start in (0, 40)
        for n in range(110)
    ]
    texts += [words[start : start + 150] for start in (13, 27)]
    rng.shuffle(texts)
    return make_near_duplicate_texts() | {
        2 * n + 1: " ".join(text) for n, text in enumerate(texts)
    }


@pytest.mark.parametrize("group_tokens", [1 << 17, 700])
def test_components_are_unchanged_without_link_counting(spark, group_tokens):
    texts = make_bridged_clusters()
    result_df = near_duplicates(
        documents(spark, texts), count_links=False, group_tokens=group_tokens
    )
    expected = brute_force.cluster_by_jaccard(texts, 5, 80)
    assert {doc_id: row[1:] for doc_id, row in collect_by_id(result_df).items()} == {
        doc_id: stats[:2] for doc_id, stats in expected.items()
    }


def test_cluster_is_connected_with_one_comparison_per_group(spark, monkeypatch):
    words = generate_words(Random(8), 200)
    texts = [" ".join(words[:i] + words[i + 1 :]) for i in range(5, 185)]
    original_compare = token_groups._compare
    calls = []

    def compare_spy(groups, pairs, *args, **kwargs):
        calls.append((groups.count(), pairs.count()))
        return original_compare(groups, pairs, *args, **kwargs)

    monkeypatch.setattr(token_groups, "_compare", compare_spy)
    deduplicated_df = drop_near_duplicates(documents(spark, texts), group_tokens=1000)

    assert list(collect_by_id(deduplicated_df)) == [0]
    (num_groups, hub_pairs), (_, cross_cluster_pairs) = calls
    assert num_groups > 40 and (hub_pairs, cross_cluster_pairs) == (num_groups - 1, 0)


def test_threshold_is_inclusive_and_smallest_id_is_kept(spark):
    words = generate_words(Random(5), 14)
    sizes = {7: 14, 3: 12, 9: 10}
    rows = [(doc_id, " ".join(words[:size])) for doc_id, size in sizes.items()]
    docs = make_documents_df(spark, [*rows, rows[0], rows[2], (None, rows[0][1])])

    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "3",
        "9",
        "9",
        "None",
    ]


def test_empty_input_returns_empty_result(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_labels_path_and_star_with_smallest_id(spark):
    path = list(range(40))
    Random(6).shuffle(path)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 300),
    ]
    components_df = connected_components(
        create_local_df(spark, edges * 2, "a long, b long")
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 130), 200], 100
    )
    assert dict(components_df.collect()) == expected
