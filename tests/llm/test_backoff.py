"""Tests for Stupid Backoff scoring and the underlying count tables."""

from collections import Counter
from math import log10
from random import Random

import pytest

from mansard.llm.backoff import backoff_scores
from mansard.llm.blocks import Blocks
from mansard.llm.counts import build_key_runs
from mansard.llm.words import Words
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_documents_df,
    generate_words,
    make_edge_case_texts,
)


def generate_texts(seed: int) -> list[str]:
    rng = Random(seed)
    vocabulary = generate_words(Random(7), 12)
    word_lists = (
        rng.choices(vocabulary, k=n) + generate_words(rng, n % 2) for n in range(40)
    )
    return list(map(" ".join, word_lists))


def test_leave_one_out_scores_match_brute_force(spark):
    texts = generate_texts(1) + make_edge_case_texts()
    counts = brute_force.count_ngrams(texts, 3)
    actual = collect_by_id(backoff_scores(documents(spark, texts)))

    assert len(actual) == len(texts)
    for doc_id, text in enumerate(texts):
        doc_counts = brute_force.count_ngrams([text], 3)
        expected = brute_force.backoff_score(text, counts, doc_counts, 3, 0.4)
        assert actual[doc_id].log10_score == pytest.approx(expected)
        assert actual[doc_id].n_words == doc_counts[()]
        assert (actual[doc_id].perplexity is None) == (doc_counts[()] == 0)


@pytest.mark.parametrize("order", [1, 4])
def test_uses_counts_from_separate_training_corpus(spark, settings, order):
    # With blocks this small, most runs contain a single key, as they do in a very large corpus.
    settings({"spark.sql.shuffle.partitions": "60"})
    texts = generate_texts(2)
    training_texts = generate_texts(3)
    counts = brute_force.count_ngrams(training_texts, order)
    input_dfs = documents(spark, texts), documents(spark, training_texts)
    actual = collect_by_id(backoff_scores(*input_dfs, order=order, alpha=0.3))
    expected = [
        brute_force.backoff_score(text, counts, Counter(), order, 0.3) for text in texts
    ]
    assert [actual[n].log10_score for n in range(len(texts))] == pytest.approx(expected)


def test_matches_hand_computed_score_with_null_and_duplicate_ids(spark):
    rows = [(1, "a b a c"), (1, "a b a c"), (None, "a b z"), (2, "A b c z")]
    actual = collect_by_id(backoff_scores(make_documents_df(spark, rows), order=2))

    expected = log10(2 / 4 * 1 / 2 * (0.4 * 1 / 4) * (0.4 * 0.4 / 4))
    assert actual.keys() == {1, 2}
    assert actual[2][1:] == pytest.approx((4, 1, 2, expected, 10 ** (-expected / 4)))


def test_hot_key_is_aggregated_to_one_entry_per_block(spark):
    blocks = Blocks.of(documents(spark, ["the " * 1000] * 100))
    runs = build_key_runs(
        blocks, lambda texts: Words.of(texts).hashes, parts=5
    ).collect()
    assert [run.size for run in runs] == [1] * blocks.count
    assert sum(run.total for run in runs) == 100_000


def test_handles_empty_inputs(spark):
    assert backoff_scores(documents(spark, [])).isEmpty()
    scores_df = backoff_scores(
        documents(spark, ["word"]), documents(spark, []), order=1
    )
    assert scores_df.first().log10_score == pytest.approx(log10(0.4))
