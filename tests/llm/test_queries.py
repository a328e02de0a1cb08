"""Tests for the built-in corpus queries and the corpus pipeline on the sample tables."""

from base64 import b32encode
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha1, sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mansard.llm import queries, queries_sql, recipe
from mansard.llm.ordinal import fit_ordinal_model
from mansard.queries.inputs import table
from mansard.scratch import stage
from tests.comparing import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_documents_df, make_edge_case_texts


@pytest.fixture(scope="module")
def folder(data_dir):
    """Return the dataset directory with extra nulls and duplicates, falling back to sf0.01."""
    return data_dir / ("odd" if (data_dir / "odd").is_dir() else "sf0.01")


def read_column_by_id(folder, table_name: str, column: str) -> dict:
    arrow_table = pq.read_table(folder / f"{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(folder):
    return read_column_by_id(folder, "documents", "text")


@pytest.mark.parametrize("name", ["link_similar_documents", "score_documents"])
def test_query_matches_reference_sql(spark, folder, name):
    result_df = getattr(queries, name)(spark, str(folder))
    assert_matches_sql(result_df, getattr(queries_sql, name.upper()), folder)


def test_line_cleaning_matches_reference_counts_and_quality_labels(
    spark, folder, texts
):
    rows_by_id = collect_by_id(queries.clean_document_lines(spark, str(folder)))

    for doc_id, text in texts.items():
        n_words, *_, n_repeated = counts = brute_force.text_statistics(text)
        assert rows_by_id[doc_id][1:7] == (
            *counts,
            n_words < 20 or 100 * n_repeated > 30 * n_words,
        )
    quality = read_column_by_id(folder, "labels", "quality")
    eval_ids = [
        i for i in quality if quality[i] is not None and not rows_by_id[i].base_failed
    ]
    assert np.mean([rows_by_id[i].kept == quality[i] for i in eval_ids]) > 0.99
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())


def test_shards_are_balanced_and_record_document_sizes_and_checksums(
    spark, folder, texts
):
    rows_by_id = collect_by_id(queries.shard_documents(spark, str(folder)))

    encoded_texts = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    assert {i: row[1:3] for i, row in rows_by_id.items()} == {
        i: (len(data) + 1, crc32(data)) for i, data in encoded_texts.items()
    }
    sizes = Counter(row.shard for row in rows_by_id.values())
    assert (
        sorted(sizes) == list(range(16))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_repeated_passage_removal_matches_brute_force(spark, folder, texts):
    rows_by_id = collect_by_id(queries.remove_repeated_passages(spark, str(folder)))
    for doc_id, (spans, retained) in brute_force.remove_repeated_spans(
        texts, 100
    ).items():
        n_removed = sum(stop - start for start, stop in spans)
        digest = sha256(retained).hexdigest()
        assert rows_by_id[doc_id][1:] == (
            len(retained) + n_removed,
            n_removed,
            len(spans),
            digest,
        )


def test_archived_pages_round_trip_with_digests(spark, folder):
    pages = {
        i: (html or "").encode()
        for i, html in read_column_by_id(folder, "pages", "html").items()
    }
    max_ids = {payload: page_id for page_id, payload in sorted(pages.items())}
    rows_by_id = collect_by_id(queries.archive_pages(spark, str(folder)), "page_id")

    assert rows_by_id.keys() == pages.keys()
    for page_id, payload in pages.items():
        type_and_ref = (
            ("response", None)
            if max_ids[payload] == page_id
            else ("revisit", max_ids[payload])
        )
        digest = b32encode(sha1(payload).digest()).decode()
        assert rows_by_id[page_id][1:5] == (len(payload), digest, *type_and_ref)


def test_flags_documents_containing_benchmark_passages(spark, folder, texts):
    passages = list(
        filter(None, read_column_by_id(folder, "benchmark", "text").values())
    )
    rows_by_id = collect_by_id(queries.flag_contaminated_documents(spark, str(folder)))
    expected = {
        i: any(passage in (text or "") for passage in passages)
        for i, text in texts.items()
    }
    assert {i: row.contaminated for i, row in rows_by_id.items()} == expected and any(
        expected.values()
    )


def test_domain_mix_matches_weights_by_ground_truth_language(spark, folder):
    lang_by_id = read_column_by_id(folder, "documents", "lang")
    tokens_by_lang = Counter()
    for row in queries.mix_domains(spark, str(folder)).collect():
        tokens_by_lang[lang_by_id[row.doc_id]] += row.rate * row.tokens
    del tokens_by_lang[None]
    shares = {
        lang: tokens / tokens_by_lang.total() for lang, tokens in tokens_by_lang.items()
    }
    assert shares == pytest.approx(recipe.DOMAIN_WEIGHTS, abs=0.015)


def test_classifier_is_accurate_on_holdout_set(spark, data_dir):
    docs, labels = (
        table(spark, str(data_dir / "sf0.1"), name) for name in ("documents", "labels")
    )
    ratings = recipe.labels_to_ratings(labels)
    is_holdout = F.col("doc_id") % 7 == 0
    model = fit_ordinal_model(docs, ratings.filter(~is_holdout))

    scored_df = model.rate(
        docs.join(ratings.filter(is_holdout), "doc_id"), recipe.CLEAN
    )
    keep_rates = dict(
        scored_df.groupBy("grade").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert (
        keep_rates[recipe.CLEAN] > 0.98
        and keep_rates[recipe.JUNK] < 0.03
        and keep_rates[recipe.TOXIC] < 0.3
    )


def run_stages(spark, docs, folder) -> list[list]:
    results = []
    for _, transform in corpus_pipeline.STAGES:
        input_columns = docs.columns
        docs = stage(transform(spark, docs, str(folder)))
        assert docs.columns[: len(input_columns)] == input_columns
        results.append(docs.collect())
    assert docs.columns[len(input_columns) :] == ["curve_index", "shard", "slot"]
    return results


def test_pipeline_applies_each_stage_to_edge_case_and_empty_input(spark, folder, texts):
    source_df = table(spark, str(folder), "documents")
    edge_case_df = make_documents_df(
        spark, [(None, texts[0]), *enumerate(make_edge_case_texts(), start=10**6)]
    )
    docs = source_df.union(source_df.limit(20)).unionByName(
        edge_case_df, allowMissingColumns=True
    )
    with ThreadPoolExecutor() as pool:
        empty_input_future = pool.submit(run_stages, spark, docs.limit(0), folder)
        cleaned, deduped, decontaminated, mixed, sharded = run_stages(
            spark, docs, folder
        )

    assert not any(empty_input_future.result())
    assert (
        len(texts)
        > len(cleaned)
        > len(deduped)
        > len(decontaminated)
        > len(mixed)
        == len(sharded)
    )
    assert all(brute_force.split_words(row.text) for row in cleaned)
    texts_by_id = {row.doc_id: row.text for row in cleaned if row.doc_id is not None}
    canonical_ids = {
        component
        for _, component, _ in brute_force.cluster_by_jaccard(
            texts_by_id, 5, 80
        ).values()
    }
    assert {row.doc_id for row in deduped} - {None} == canonical_ids
    passages = list(
        filter(None, read_column_by_id(folder, "benchmark", "text").values())
    )
    expected = [
        row for row in deduped if not any(passage in row.text for passage in passages)
    ]
    assert Counter(decontaminated) == Counter(expected) >= Counter(mixed)
