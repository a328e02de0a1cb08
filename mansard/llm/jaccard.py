"""An exact Jaccard self-join on word shingles, using a token-group matrix.

Follows Li, Yu and Koudas, "LES3: learning-based exact set similarity search" (2021):

1. Similar sets are put into groups of bounded size, and each group stores the union of its tokens.
2. A query's overlap with that union bounds its similarity to every member of the group.
3. Groups whose bound is below the threshold are pruned, and members of the rest are compared.

A token is the 64-bit hash of a shingle. Tokens unique to one document count towards its set size
but are then dropped, and a query is compared only with groups that share one of its rarest tokens
(prefix filtering). Neither optimisation misses a link. Links are aggregated locally into counts and
a spanning forest, so the pairs of a near-duplicate cluster are never all materialised.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mansard.llm.arrays import (
    element_indices,
    to_list_array,
    sizes_to_offsets,
    run_starts,
)
from mansard.llm.blocks import Blocks
from mansard.llm.components import connected_components
from mansard.llm.counts import BlockCounts, repeated_key_counts
from mansard.llm.token_groups import GROUP_TOKENS, connect_sets, link_sets
from mansard.llm.words import Words
from mansard.operators.skew import salted_join
from mansard.scratch import stage, stage_result


def near_duplicates(
    docs: DataFrame,
    *,
    shingle: int = 5,
    percent: int = 80,
    count_links: bool = True,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id, n_shingles, component_id, n_links`` per document.

    A document's set holds its distinct n-grams of ``shingle`` words, or all of its words as one
    shingle if it has fewer. Words are split on whitespace, with ASCII letters lowercased. Two
    documents are linked if their Jaccard similarity is at least ``percent`` percent.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` is the number of
    directly linked documents. If ``count_links`` is false, that column is omitted and documents
    already known to be connected are not compared, which is far cheaper on large clusters.
    The components are the same either way, and ``group_tokens`` does not affect the result.

    A text that is null or has no words has an empty set and no links. Long texts are not truncated.
    Rows with a null id are dropped and rows that share an id count once, as in ``Blocks``. Other
    columns are ignored, and empty input gives an empty result.
    """
    if shingle < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the percentage must lie between 1 and 100"
        )
    link = partial(
        link_sets if count_links else connect_sets, group_tokens=group_tokens
    )
    components = stage_result(
        partial(_similarity_join, Blocks.of(docs), shingle, percent, link)
    )
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each component of ``near_duplicates``.

    Rows with a null id are kept, and rows that share an id are kept or dropped together.
    """
    components = near_duplicates(docs, count_links=False, **options)
    duplicates = stage(
        components.filter(F.col("component_id") != F.col("doc_id")).select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _similarity_join(
    blocks: Blocks,
    shingle: int,
    percent: int,
    link: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    sets = stage(_shingle_sets(blocks, shingle, percent))
    candidates = sets.filter(F.col("signature").isNotNull())

    # Documents with the same set size and shared tokens have the same links, so compare only one
    # representative per signature.
    signature_groups = stage(
        candidates.groupBy("signature").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("copies")
        )
    )
    representatives = candidates.withColumnRenamed("doc_id", "id").join(
        signature_groups, "id"
    )
    forest = stage(link(representatives, percent))

    link_counts = forest.groupBy("id").agg(F.sum("links").alias("n_links"))
    components = connected_components(forest.select("id", "root")).withColumnRenamed(
        "node", "id"
    )
    linked = signature_groups.join(link_counts, "id").join(components, "id", "left")
    linked = linked.select(
        "signature", F.coalesce("component", "id").alias("component"), "n_links"
    )
    members = salted_join(
        candidates.select("doc_id", "signature"),
        stage(linked),
        ["signature"],
        spread_by=["doc_id"],
    )
    return sets.join(members, "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


@dataclass(frozen=True)
class _Sets:
    """The sorted, distinct shingle hashes of each text, with the text index of each hash."""

    tokens: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle: int) -> "_Sets":
        words = Words.of(texts)
        text_idx, word_idx = element_indices(words.counts)
        is_complete = word_idx >= np.minimum(words.counts, shingle)[text_idx] - 1
        tokens = words.ngrams(shingle)[is_complete]
        text_idx = text_idx[is_complete]
        for doc_tokens in np.split(tokens, run_starts(text_idx)[1:]):
            doc_tokens.sort()
        distinct_idx = run_starts(text_idx, tokens)
        return cls(tokens[distinct_idx], text_idx[distinct_idx])


def _shingle_sets(blocks: Blocks, shingle: int, percent: int) -> DataFrame:
    doc_freqs = repeated_key_counts(
        blocks, lambda texts: _Sets.of(texts, shingle).tokens
    )
    return blocks.map_with(
        doc_freqs,
        partial(_shared_tokens, shingle=shingle, percent=percent),
        "doc_id long, size long, tokens array<long>, signature binary",
    )


def _shared_tokens(
    docs: pa.RecordBatch, answers: pa.Table, shingle: int, percent: int
) -> pa.Table:
    """Return each set's size and, if it can reach the threshold, its shared tokens, rarest first."""
    sets = _Sets.of(docs["text"], shingle)
    doc_freqs = BlockCounts.read(sets.tokens, answers).of(sets.tokens)
    sizes = np.bincount(sets.text, minlength=len(docs))
    shared_counts = np.bincount(sets.text[doc_freqs > 0], minlength=len(docs))
    shared_counts[100 * shared_counts < percent * sizes] = 0

    shared_idx = np.flatnonzero((doc_freqs > 0) & (shared_counts > 0)[sets.text])
    tokens = sets.tokens[
        shared_idx[np.lexsort((doc_freqs[shared_idx], sets.text[shared_idx]))]
    ].view(np.int64)
    signatures = [
        (
            blake2b(np.append(doc_tokens, size), digest_size=16).digest()
            if len(doc_tokens)
            else None
        )
        for size, doc_tokens in zip(
            sizes, np.split(tokens, sizes_to_offsets(shared_counts)[1:])
        )
    ]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "size": sizes,
            "tokens": to_list_array(tokens, shared_counts),
            "signature": pa.array(signatures, pa.binary()),
        }
    )
