"""Parse a cleaning policy and the steps to run from TOML.

Keys are the fields of ``CleaningPolicy`` plus ``steps``; omitted keys use their defaults::

    key = ["order_id"]
    steps = ["latest_per_key", "null_negatives", "impute_medians"]
    fill = ["discount"]                       # select columns by name
    non_negative = { keywords = ["price"] }   # or by names, keywords and prefixes
    fill_values = { discount = 0 }
"""

import tomllib
from dataclasses import fields
from typing import Any, get_origin

from mansard.functions.columns import ColumnSelector
from mansard.plans.cleaning.policy import CleaningPolicy
from mansard.plans.cleaning.steps import BUILT_IN_STEPS, DEFAULT_STEPS, Step


def parse_settings(toml: str) -> tuple[CleaningPolicy, tuple[Step, ...]]:
    """Parse TOML into a policy and steps. Raise ``ValueError`` for an unknown key or step."""
    settings = tomllib.loads(toml)
    step_names = _parse_string_tuple(
        settings.pop("steps", [step.name for step in DEFAULT_STEPS])
    )
    field_types = {field.name: field.type for field in fields(CleaningPolicy)}
    if unknown := (settings.keys() - field_types.keys()) | (
        set(step_names) - BUILT_IN_STEPS.keys()
    ):
        raise ValueError(
            f"unknown cleaning settings or steps: {', '.join(sorted(unknown))}"
        )
    kwargs = {
        name: _convert_setting(value, field_types[name])
        for name, value in settings.items()
    }
    return CleaningPolicy(**kwargs), tuple(BUILT_IN_STEPS[name] for name in step_names)


def _convert_setting(value: Any, field_type: type) -> Any:
    if field_type is ColumnSelector:
        criteria = value if isinstance(value, dict) else {"names": value}
        return ColumnSelector(
            **{key: _parse_string_tuple(patterns) for key, patterns in criteria.items()}
        )
    return _parse_string_tuple(value) if get_origin(field_type) is tuple else value


def _parse_string_tuple(value: Any) -> tuple[str, ...]:
    if not isinstance(value, list):
        raise ValueError(f"expected a list of names, not {value!r}")
    return tuple(value)
