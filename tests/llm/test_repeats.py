"""Tests for the column-wise suffix index and the repeated-passage removal built on it."""

from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from mansard.llm import suffix_index
from mansard.llm.anchors import cut
from mansard.llm.bwt import PartialIndex
from mansard.llm.repeats import remove_repeats
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    documents,
    apply_random_edits,
    make_documents_df,
    generate_words,
    make_edge_case_texts,
)

SHAPES = array_shapes(min_dims=2, max_dims=2, max_side=9)


@settings(deadline=None, database=None)
@given(arrays(np.uint8, SHAPES, elements=st.sampled_from([0, 1, 255])))
def test_index_matches_naive_suffix_sort(strings):
    n_strings, width = strings.shape
    index = PartialIndex.of_empty_suffixes(n_strings, width)
    for column in strings.T[::-1]:
        index = index.insert(column)

    positions = [
        (string_id, start)
        for string_id in range(n_strings)
        for start in range(width + 1)
    ]
    suffixes = sorted(
        (bytes(strings[string_id, start:]), string_id, start)
        for string_id, start in positions
    )
    lcp_lengths = [
        len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert index.lcp.tolist() == [0, *lcp_lengths]
    for rank, (_, string_id, start) in enumerate(suffixes):
        assert start == 0 or index.bwt[rank] == strings[string_id, start - 1]
        assert start == width or index.suffix_ranks()[string_id, start] == rank


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=60), max_size=5))
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(texts):
    segments = cut(pa.array(texts, pa.string()), window=10, anchor_length=5)
    anchor_by_window, positions = {}, []
    columns = segments.text, segments.start_in_text, segments.windows, segments.anchor
    for text_id, start, n_windows, anchor in zip(*columns):
        for offset in range(start, start + n_windows):
            positions.append((text_id, offset))
            assert (
                anchor_by_window.setdefault(
                    texts[text_id][offset : offset + 10], anchor
                )
                == anchor
            )
    assert positions == [
        (n, offset) for n, text in enumerate(texts) for offset in range(len(text) - 9)
    ]


def assert_equals_brute_force(spark, texts: dict, window: int, **options):
    rows_by_id = collect_by_id(
        remove_repeats(documents(spark, texts), window, **options)
    )
    actual = {
        i: ([tuple(span) for span in row.spans], row.kept)
        for i, row in rows_by_id.items()
    }
    assert actual == brute_force.remove_repeated_spans(texts, window)
    assert all(
        row.n_bytes == len((texts[i] or "").encode()) for i, row in rows_by_id.items()
    )


def test_matches_brute_force_on_duplicates_near_duplicates_and_edge_cases(spark):
    rng = Random(1)
    originals = [generate_words(rng, 150) for _ in range(12)]
    texts = [
        " ".join(apply_random_edits(rng, rng.choice(originals), n % 5))
        for n in range(60)
    ]
    texts += make_edge_case_texts()
    rng.shuffle(texts)
    assert_equals_brute_force(
        spark, {3 * n - 20: text for n, text in enumerate(texts)}, 100
    )


def test_repeats_require_min_length_and_never_span_documents(spark):
    passage = "".join(generate_words(Random(2), 40, "abcdefgh"))[:100]
    texts = [
        f"<{passage}>",
        f"[{passage[:99]}]",
        passage[:50],
        passage[50:],
        f"({passage})",
    ]
    rows_by_id = collect_by_id(remove_repeats(documents(spark, texts)))
    assert [rows_by_id[n].kept.decode() for n in range(5)] == [*texts[:4], "()"]


def test_skewed_anchors_small_collections_and_short_passes_do_not_affect_results(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_index, "STRINGS_PER_COLLECTION", 40)
    rng = Random(3)
    texts = {n: "".join(rng.choices("ab", k=rng.randrange(120))) for n in range(80)}
    assert_equals_brute_force(
        spark, texts, 13, steps_per_pass=7, max_strings_per_anchor=3
    )


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    rows = [
        (None, "abcdefghij"),
        (1, "abcdefghij"),
        (1, "abcdefghij"),
        (2, "abcdefghij!"),
        (2, ""),
    ]
    rows_by_id = collect_by_id(remove_repeats(make_documents_df(spark, rows), 8))
    assert {doc_id: row.kept for doc_id, row in rows_by_id.items()} == {
        1: b"abcdefghij",
        2: b"!",
    }
    assert remove_repeats(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="min_length"):
        remove_repeats(documents(spark, []), 3)
