"""Tests for fuzzy matching of benchmark items in documents."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mansard.llm.decontamination import (
    contamination_report,
    decontaminate,
    find_benchmark_matches,
    substring_edit_distance,
)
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

# Synthetic benchmark question written for these tests.
QUESTION = "Which river flows through the old town of Évora, and why?"


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert substring_edit_distance(pattern, text) == brute_force.min_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("percent, bytes_per_pass", [(20, 1 << 20), (45, 500)])
def test_finds_exactly_the_matches_within_error_threshold(
    spark, percent, bytes_per_pass
):
    rng = Random(8)
    vocabulary = generate_words(Random(9), 25)
    items = [rng.choices(vocabulary, k=size) for size in (5, 9, 14, 23, 40, 70)]
    texts = []
    for n in range(90):
        item = items[n % len(items)]
        prefix, suffix = (
            rng.choices(vocabulary, k=rng.choice([0, 30])) for _ in range(2)
        )
        texts.append(
            prefix
            + apply_random_edits(rng, item, rng.randrange(len(item) * 2 // 3))
            + suffix
        )

    matches_df = find_benchmark_matches(
        documents(spark, [" ".join(words) for words in texts] + make_edge_case_texts()),
        benchmark(spark, [(n, " ".join(words)) for n, words in enumerate(items)]),
        error_percent=percent,
        bytes_per_pass=bytes_per_pass,
    )

    expected = [
        (doc_id, item_id, distance, len(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if 100 * (distance := brute_force.min_edit_distance(item, text))
        <= percent * len(item)
    ]
    assert 30 < len(expected) and sorted(map(tuple, matches_df.collect())) == expected


def test_matching_ignores_case_punctuation_and_whitespace(spark):
    texts = [
        "Quiz: “WHICH river\nflows through the old—town of ÉVORA and why”",
        "Which river flows through the",
        "old town of Évora, and why?",
        "前文。这是一道编造的测试题目。后文",
        "yes",
    ]
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, "这是一道编造的考试题目"),
        (3, "yes"),
        (4, None),
    ]
    actual = collect_by_id(
        contamination_report(documents(spark, texts), benchmark(spark, items))
    )
    assert [actual[n][1:] for n in (0, 3)] == [(True, 1, 1, 0), (True, 1, 2, 1)]
    assert {actual[n][1:] for n in (1, 2, 4)} == {(False, 0, None, None)}


def test_handles_null_ids_duplicate_ids_and_empty_inputs(spark):
    docs = make_documents_df(
        spark, [(None, QUESTION), (1, QUESTION), (1, QUESTION), (2, "x"), (2, "x")]
    )
    benchmark_df = benchmark(spark, [(None, QUESTION)])

    clean_df = decontaminate(docs, benchmark_df)

    assert clean_df.columns == docs.columns and [
        row.doc_id for row in clean_df.collect()
    ] == [2, 2]
    assert decontaminate(docs, benchmark(spark, [])).count() == 5
    assert contamination_report(documents(spark, []), benchmark_df).isEmpty()
