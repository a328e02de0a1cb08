"""A naive Bayes classifier that estimates a text's probabilities over a small set of domains."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mansard.llm.arrays import (
    element_indices,
    chunk_batches,
    to_list_array,
    chunk_texts,
)
from mansard.llm.features import hash_to_column
from mansard.llm.words import WHITE_SPACE_AND_PUNCTUATION, Words

MAX_DOMAINS = 64

_HASH_BITS = 16
_SMOOTHING = 0.5
# Words are not independent, so a long text's log-likelihood is scaled down to that of this many
# average words. Otherwise every posterior would be 0 or 1, even for a text that mixes two domains.
_EVIDENCE_WORDS = 4


@dataclass(frozen=True)
class DomainModel:
    """A fitted classifier. ``log_likelihoods`` has a row per domain and a column per hashed word."""

    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def membership(self, text: Column) -> Column:
        """Return a struct of the text's ``tokens`` (word count) and ``posteriors``, one per domain.

        A text that is null or has no words gets zero tokens and the priors as its posteriors.
        """

        @F.arrow_udf("tokens long, posteriors array<double>")
        def classify(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._classify(chunk) for chunk in chunk_texts(texts)]
            )

        return classify(text)

    def _classify(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts, WHITE_SPACE_AND_PUNCTUATION)
        text_idx = element_indices(words.counts)[0]
        columns = hash_to_column(words.hashes, _HASH_BITS)
        scores = [
            np.bincount(text_idx, log_probs[columns], len(texts))
            for log_probs in self.log_likelihoods
        ]
        damping = np.maximum(words.counts / _EVIDENCE_WORDS, 1)
        logits = self.log_priors + np.stack(scores, axis=1) / damping[:, None]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        posteriors = (exp_logits / exp_logits.sum(axis=1, keepdims=True)).ravel()
        return pa.StructArray.from_arrays(
            [
                words.counts,
                to_list_array(posteriors, np.full(len(texts), len(self.domains))),
            ],
            ["tokens", "posteriors"],
        )


def fit_domain_model(labelled_docs: DataFrame, domains: Sequence[str]) -> DomainModel:
    """Fit the model on all ``text, domain`` rows, ignoring those with a null or unlisted domain.

    The model's size depends only on the number of domains. A domain with no training words is never
    predicted, unless no domain has any, in which case all are equally likely.
    """
    if not 0 < len(set(domains)) == len(domains) <= MAX_DOMAINS:
        raise ValueError(f"name between 1 and {MAX_DOMAINS} distinct domains")
    domain_idx = F.array_position(F.lit(list(domains)), F.col("domain")) - 1
    word_counts = (
        labelled_docs.select("text", domain_idx.alias("number"))
        .filter(F.col("number") >= 0)
        .mapInArrow(
            partial(_count_words, domains=len(domains)), "cell long, words long"
        )
        .groupBy("cell")
        .agg(F.sum("words").alias("words"))
        .toArrow()
    )
    counts = np.zeros((len(domains), 1 << _HASH_BITS))
    counts.flat[word_counts["cell"].to_numpy()] = word_counts["words"].to_numpy()

    totals = counts.sum(axis=1)
    priors = (
        totals / totals.sum()
        if totals.any()
        else np.full(len(domains), 1 / len(domains))
    )
    log_priors = np.log(priors, out=np.full(len(domains), -np.inf), where=priors > 0)
    # Smoothing in proportion to a domain's size keeps an unknown word from favouring small domains.
    smoothed = counts + _SMOOTHING * np.where(priors > 0, priors, 1)[:, None]
    log_likelihoods = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return DomainModel(tuple(domains), log_priors, log_likelihoods)


def _count_words(
    batches: Iterator[pa.RecordBatch], domains: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(domains << _HASH_BITS, np.int64)
    for batch in chunk_batches(batches):
        words = Words.of(batch["text"], WHITE_SPACE_AND_PUNCTUATION)
        domain_idx = np.repeat(batch["number"].to_numpy(), words.counts)
        np.add.at(
            counts,
            (domain_idx << _HASH_BITS) | hash_to_column(words.hashes, _HASH_BITS),
            1,
        )
    yield pa.record_batch({"cell": np.flatnonzero(counts), "words": counts[counts > 0]})
