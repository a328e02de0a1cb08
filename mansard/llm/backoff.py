"""Score documents with a stupid-backoff n-gram model.

As in Brants et al., "Large language models in machine translation" (2007), a word's score is its
relative frequency after the longest context in which it has been seen, multiplied by ``alpha`` for
each backoff step. There is one hash-partitioned count table per n-gram order. The documents'
n-grams are joined to these tables, and the log scores are summed per document.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mansard.llm.arrays import element_indices, run_starts
from mansard.llm.blocks import Blocks
from mansard.llm.counts import (
    decode_joined_counts,
    build_count_table,
    join_counts,
    build_key_runs,
    repeated_key_counts,
)
from mansard.llm.words import Words
from mansard.scratch import stage


def backoff_scores(
    docs: DataFrame,
    training_docs: DataFrame | None = None,
    *,
    order: int = 3,
    alpha: float = 0.4,
) -> DataFrame:
    """Return ``doc_id, n_words, n_unseen, n_backed_off, log10_score, perplexity`` per document.

    Counts come from all of ``training_docs``. If omitted, each document is scored with leave-one-out
    counts, so repetition within a document does not raise its score. Words are split on whitespace,
    ASCII letters are lowercased, and n-grams never span documents. An out-of-vocabulary word
    scores ``alpha`` times what a word seen once would. The scores are not probabilities, so
    ``perplexity`` is only useful for ranking documents.

    A text that is null or has no words gets a score of 0 and a null perplexity. Long texts are not
    truncated. Rows with a null id are dropped and the rest are deduplicated by id, as in ``Blocks``.
    Other columns are ignored, and empty input gives an empty result.
    """
    if order < 1 or not 0 < alpha <= 1:
        raise ValueError(
            "the order must be at least 1, and alpha above 0 and at most 1"
        )
    blocks = Blocks.of(docs)
    words = _word_ngram_counts(
        blocks, training_docs and Blocks.of(training_docs), order
    )

    is_word = F.col("context_size").isNotNull()
    matched_order = F.greatest(
        F.lit(0), *(F.when(_is_ngram_seen(n), n) for n in range(1, order + 1))
    )
    backoff_steps = F.col("context_size") + 1 - matched_order
    frequency = F.coalesce(
        *(
            F.when(_is_ngram_seen(n), F.expr(f"count_{n} / context_{n}"))
            for n in range(order, 0, -1)
        ),
        1 / F.col("context_1"),
    )
    score = F.log10(frequency) + backoff_steps * F.log10(F.lit(alpha))
    doc_scores = words.groupBy("doc_id").agg(
        F.count_if(is_word).alias("n_words"),
        F.count_if(is_word & ~_is_ngram_seen(1)).alias("n_unseen"),
        F.count_if(backoff_steps > 0).alias("n_backed_off"),
        F.coalesce(F.sum(score), F.lit(0.0)).alias("log10_score"),
    )
    return doc_scores.withColumn(
        "perplexity", F.pow(10, -F.try_divide("log10_score", "n_words"))
    )


def _is_ngram_seen(size: int) -> Column:
    """Check that an n-gram of ``size`` words ends at this word and has a positive count."""
    return (F.col("context_size") >= size - 1) & (F.col(f"count_{size}") > 0)


def _word_ngram_counts(
    blocks: Blocks, training_blocks: Blocks | None, order: int
) -> DataFrame:
    """Return one row per word, with counts for the n-grams ending at it and for their contexts.

    A unigram's context is the whole corpus. Orders are joined sequentially, which limits scratch
    space to what the largest join needs.
    """
    sizes = range(1, order + 1)
    counts_by_order = [
        _join_ngram_counts(blocks, training_blocks, size).withColumn(
            "order", F.lit(size)
        )
        for size in sizes
    ]
    unigrams = (
        build_key_runs(training_blocks, partial(_ngram_hashes, size=1), parts=1)
        if training_blocks
        else counts_by_order[0]
    )
    corpus_words = unigrams.agg(F.sum("total")).first()[0] or 0
    counts_schema = ", ".join(
        f"count_{size} long, context_{size} long" for size in sizes
    )
    return blocks.map_with(
        reduce(DataFrame.unionByName, counts_by_order),
        partial(
            _explode_words,
            order=order,
            corpus_words=corpus_words,
            leave_out=training_blocks is None,
        ),
        f"doc_id long, context_size int, {counts_schema}",
    )


def _ngram_hashes(texts: pa.Array, size: int) -> np.ndarray:
    return Words.of(texts).ngrams(size)


def _join_ngram_counts(
    blocks: Blocks, training_blocks: Blocks | None, size: int
) -> DataFrame:
    key_fn = partial(_ngram_hashes, size=size)
    if training_blocks is None:
        # Skip singleton n-grams: their leave-one-out count is 0, and no other document looks them up.
        return repeated_key_counts(blocks, key_fn)
    num_partitions = max(blocks.count, training_blocks.count)
    count_table = build_count_table(
        build_key_runs(training_blocks, key_fn, num_partitions)
    )
    return stage(
        join_counts(build_key_runs(blocks, key_fn, num_partitions), count_table)
    )


def _explode_words(
    docs: pa.RecordBatch,
    answers: pa.Table,
    order: int,
    corpus_words: int,
    leave_out: bool,
) -> pa.Table:
    words = Words.of(docs["text"])
    doc_indices, positions = element_indices(words.counts)
    doc_ids = docs["doc_id"].to_numpy()
    columns = {
        "doc_id": doc_ids[doc_indices],
        "context_size": np.minimum(positions, order - 1).astype(np.int32),
    }

    context_counts = corpus_words - words.counts[doc_indices] * leave_out
    for size in range(1, order + 1):
        ngram_ids = np.unique(words.ngrams(size), return_inverse=True)[1]
        counts = decode_joined_counts(answers.filter(pc.field("order") == size))[
            ngram_ids
        ]
        if leave_out:
            counts -= _occurrence_counts(doc_indices * len(ngram_ids) + ngram_ids)
        columns |= {
            f"count_{size}": counts,
            f"context_{size}": np.maximum(context_counts, 1),
        }
        context_counts = np.roll(counts, 1)

    # A document with no words still needs a row to appear in the aggregation.
    empty_docs = pa.table({"doc_id": doc_ids[words.counts == 0]})
    return pa.concat_tables([pa.table(columns), empty_docs], promote_options="default")


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    sort_order = np.argsort(values)
    run_lengths = np.diff(run_starts(values[sort_order]), append=len(values))
    counts = np.empty(len(values), np.int64)
    counts[sort_order] = np.repeat(run_lengths, run_lengths)
    return counts
