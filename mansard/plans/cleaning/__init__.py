"""The cleaning pipeline: a sequence of steps configured by a policy, with a per-step audit."""

from mansard.plans.cleaning.policy import CleaningPolicy
from mansard.plans.cleaning.run import CleaningResult, clean
from mansard.plans.cleaning.steps import DEFAULT_STEPS, Effect, Step

__all__ = [
    "DEFAULT_STEPS",
    "CleaningPolicy",
    "CleaningResult",
    "Effect",
    "Step",
    "clean",
]
