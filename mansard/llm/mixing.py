"""Sample a corpus to match target domain weights, given probabilistic domain membership.

A document of n tokens with posterior p[k], sampled at rate r, adds r * n * p[k] expected tokens to
domain k. The rates are fitted by projected gradient descent on the squared differences between
those totals and the targets, each divided by the domain's size. With a step size of 1 / n for each
document, the update is

    r <- clip(r - sum over k of p[k] * (total[k] - target[k]) / size[k], 0, max_rate)

which never overshoots, because posteriors sum to 1. Each iteration is one distributed aggregation.
Intermediate rates are not stored: each row recomputes its rate from the small residual history.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mansard.llm.domains import DomainModel, fit_domain_model
from mansard.scratch import stage
from mansard.session import create_local_df


@dataclass(frozen=True)
class DescentState:
    """Gradient descent history, used to recompute any document's sampling rate."""

    start: float
    max_rate: float
    residuals: tuple[list[float], ...] = ()

    def rate(self, membership: Column) -> Column:
        def apply_step(rate: Column, residual: Column) -> Column:
            terms = F.zip_with(
                membership.posteriors, residual, lambda p, error: p * error
            )
            updated_rate = F.aggregate(terms, rate, lambda acc, term: acc - term)
            return F.least(F.greatest(updated_rate, F.lit(0.0)), F.lit(self.max_rate))

        history = F.from_json(F.lit(json.dumps(self.residuals)), "array<array<double>>")
        current_rate = F.aggregate(history, F.lit(self.start), apply_step)
        return F.when(membership.tokens > 0, current_rate).otherwise(0.0)


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture. The three arrays hold expected token counts in ``model.domains`` order."""

    model: DomainModel
    descent: DescentState
    members: DataFrame
    available: np.ndarray
    targets: np.ndarray
    expected: np.ndarray

    def rates(self, seed: int = 0) -> DataFrame:
        """Return ``doc_id, tokens, posteriors, rate, copies`` for each document used in the fit.

        ``copies`` is the rate rounded up or down, based on a hash of the document ID and seed.
        """
        rates_df = self.members.withColumn(
            "rate", self.descent.rate(F.col("membership"))
        )
        copies = _copies(F.col("rate"), F.col("doc_id"), seed)
        return rates_df.select("doc_id", "membership.*", "rate", copies.alias("copies"))

    def draw(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Emit each row ``copies`` times. Rows are reclassified to avoid a shuffle."""
        membership = self.model.membership(F.col("text")).alias("membership")
        rows = docs.select(F.struct("*").alias("row"), membership)
        copies = _copies(
            self.descent.rate(F.col("membership")), F.col("row.doc_id"), seed
        )
        return rows.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select(
            "row.*"
        )

    def report(self) -> DataFrame:
        """Return the available, target and sampled expected token counts for each domain."""
        totals = (
            self.available.tolist(),
            self.targets.tolist(),
            self.expected.tolist(),
        )
        schema = "domain string, available double, target double, expected double"
        return create_local_df(
            self.members.sparkSession, zip(self.model.domains, *totals), schema
        )


def fit_mixture(
    docs: DataFrame,
    training_df: DataFrame,
    weights: Mapping[str, float],
    *,
    tokens: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-3,
    max_iterations: int = 100,
) -> Mixture:
    """Fit per-document sampling rates so that expected tokens per domain match ``weights``.

    ``training_df`` has ``text, domain`` and trains the classifier. ``tokens`` is the token budget,
    which defaults to the most that the limiting domain allows at ``max_rate``. Infeasible targets
    get a least-squares approximation, and the weight of a domain missing from the corpus is
    redistributed to the others. The fit converges once an iteration changes no total by more than
    ``tolerance`` times the domain's size.

    Every row gets a rate regardless of its ID and is classified on its full text. Text that is null
    or has no words gets rate 0. Other columns are ignored, and empty input yields no rates.
    """
    if (
        min(weights.values(), default=0) < 0
        or not sum(weights.values()) > 0
        or max_rate <= 0
    ):
        raise ValueError(
            "weights must not be negative or all 0, and max_rate must be positive"
        )
    model = fit_domain_model(training_df, list(weights))
    memberships = stage(
        docs.select("doc_id", model.membership(F.col("text")).alias("membership"))
    )

    available = _expected_tokens(memberships, F.lit(1.0), len(weights))
    targets = _target_tokens(
        np.array(list(weights.values()), float), available, tokens, max_rate
    )
    sizes = np.maximum(available, 1)

    descent = DescentState(
        float(min(targets.sum() / sizes.sum(), max_rate)), float(max_rate)
    )
    expected = descent.start * available
    for _ in range(max_iterations):
        residual = (expected - targets) / sizes
        previous = expected
        descent = replace(descent, residuals=(*descent.residuals, residual.tolist()))
        expected = _expected_tokens(
            memberships, descent.rate(F.col("membership")), len(weights)
        )
        if (np.abs(expected - previous) <= tolerance * sizes).all():
            break
    return Mixture(model, descent, memberships, available, targets, expected)


def _target_tokens(
    weights: np.ndarray, available: np.ndarray, tokens: float | None, max_rate: float
) -> np.ndarray:
    is_active = (weights > 0) & (available >= 1)
    if not is_active.any():
        return np.zeros(len(weights))
    proportions = weights * is_active / weights[is_active].sum()
    max_tokens = max_rate * (available[is_active] / proportions[is_active]).min()
    return proportions * (max_tokens if tokens is None else tokens)


def _copies(rate: Column, doc_id: Column, seed: int) -> Column:
    uniform = F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(2**32)) / 2**32
    return F.floor(rate + uniform).cast("int")


def _expected_tokens(memberships: DataFrame, rate: Column, domains: int) -> np.ndarray:
    tokens_df = memberships.select(
        (rate * F.col("membership.tokens")).alias("drawn"), "membership.*"
    )
    totals = (
        F.sum(F.col("drawn") * F.col("posteriors")[domain]) for domain in range(domains)
    )
    return np.array([total or 0.0 for total in tokens_df.agg(*totals).first()])
