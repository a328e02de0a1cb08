"""Tests for domain posteriors and the sampling rates fitted to target weights."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from mansard.llm.mixing import fit_mixture
from mansard.session import create_local_df
from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_documents_df,
    generate_words,
    make_edge_case_texts,
)

VOCABULARY = {
    "web": generate_words(Random(13), 40, "abcd"),
    "code": generate_words(Random(14), 40, "efgh"),
    "maths": generate_words(Random(15), 40, "ijkl"),
}
WEIGHTS = {"web": 2, "code": 1, "maths": 1}
DOMAIN_COMBINATIONS = [("web",)] * 7 + [
    ("code",),
    ("maths",),
    ("web", "code"),
    ("code", "maths"),
]


def generate_text(rng: Random, domains: tuple[str, ...]) -> str:
    size = rng.randint(10, 50)
    return " ".join(
        word for domain in domains for word in rng.choices(VOCABULARY[domain], k=size)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(16)
    rows = [
        (generate_text(rng, (domain,)), domain) for domain in list(VOCABULARY) * 100
    ]
    edge_cases = [(None, "web"), ("stray", None), ("stray", "other")]
    return create_local_df(spark, rows + edge_cases, "text string, domain string")


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(17)
    return documents(
        spark, [generate_text(rng, domains) for domains in DOMAIN_COMBINATIONS * 200]
    )


def test_sampled_word_counts_match_target_weights(docs, labelled):
    mixture = fit_mixture(
        docs, labelled, WEIGHTS, tokens=90_000, max_rate=5, tolerance=1e-5
    )

    rates = collect_by_id(mixture.rates())
    assert rates[0].posteriors[0] > 0.99 and 0.2 < rates[9].posteriors[0] < 0.8
    totals = sum(
        row.rate * row.tokens * np.array(row.posteriors) for row in rates.values()
    )
    assert totals == pytest.approx([45_000, 22_500, 22_500], rel=1e-3)
    assert [row.expected for row in mixture.report().collect()] == pytest.approx(totals)

    sampled_df = mixture.draw(docs)
    rows = sampled_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        {i: rates[i].copies for i in rates}
    )
    word_counts = Counter(word for row in rows for word in row.text.split())
    actual = [
        sum(word_counts[word] for word in set(domain_words))
        for domain_words in VOCABULARY.values()
    ]
    assert sampled_df.columns == docs.columns and actual == pytest.approx(
        totals, rel=0.06
    )


def test_infeasible_targets_get_least_squares_solution(docs, labelled):
    weights = {"web": 1, "code": 0, "maths": 1}
    mixture = fit_mixture(docs, labelled, weights, tokens=40_000, tolerance=1e-6)

    residual = (mixture.expected - mixture.targets) / mixture.available
    for row in mixture.rates().collect():
        # At the optimum, a projected gradient descent step leaves the rate unchanged.
        projected_rate = np.clip(row.rate - residual @ row.posteriors, 0, 1)
        assert projected_rate == pytest.approx(row.rate, abs=0.01)
    assert mixture.expected[2] < mixture.targets[2]


def test_defaults_exhaust_scarcest_domain_without_oversampling(docs, labelled):
    mixture = fit_mixture(docs, labelled, WEIGHTS | {"absent": 5})
    assert mixture.targets == pytest.approx(
        np.array([2, 1, 1, 0]) * mixture.available[2]
    )
    assert mixture.expected == pytest.approx(mixture.targets, rel=0.02)
    assert {row.copies for row in mixture.rates().collect()} == {0, 1}


def test_handles_edge_case_rows_and_empty_inputs(spark, labelled):
    docs = make_documents_df(
        spark, [(None, text) for text in make_edge_case_texts()] * 2
    )
    rates = fit_mixture(docs, labelled.limit(0), WEIGHTS).rates().collect()

    assert len(rates) == 2 * len(make_edge_case_texts())
    assert all(row.posteriors == pytest.approx([1 / 3] * 3) for row in rates)
    assert all((row.rate == 0) == (row.tokens == 0) for row in rates)
    empty_df = documents(spark, [])
    assert fit_mixture(empty_df, labelled, WEIGHTS).draw(empty_df).isEmpty()
    with pytest.raises(ValueError, match="weights"):
        fit_mixture(empty_df, labelled, {"web": 0})
