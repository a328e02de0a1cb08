"""Parsers that convert the values of a cleaned delivery to the warehouse's column types.

Deliveries are expected to be clean already, so these parsers differ from those for raw feeds: they
discard unexpected characters instead of interpreting them, and round half away from zero. Values
that are implausible or do not fit the target type become null.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from mansard.functions import normalize
from mansard.functions.text import exactly, extract, padded, parse_boolean
from mansard.model import YEAR_RANGE

# Boolean literals accepted in a delivery.
TRUE_VALUES = ("true", "t", "1", "yes", "y", "oui")
FALSE_VALUES = ("false", "f", "0", "no", "n", "non")

_PLAIN_NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"
_SCIENTIFIC_NUMBER_PATTERN = rf"(?=[^eE]*+[eE]){normalize.DECIMAL_PATTERN}"

ColumnTransform = Callable[[Column], Column]


class ParseErrorRule(NamedTuple):
    """A parse error to report when the extracted text matches ``applies_to`` but converts to null."""

    name: str
    applies_to: ColumnTransform


class ColumnParser(NamedTuple):
    """A two-step parser: ``isolate`` extracts the relevant text and ``convert`` parses it.

    The steps are separate so that the expensive extraction runs once, however often ``convert``
    and the ``fault`` check reference its result.
    """

    isolate: ColumnTransform
    convert: ColumnTransform
    fault: ParseErrorRule | None = None


MALFORMED_TIME = ParseErrorRule("malformed_time", lambda text: text != "")
NUMBER_TOO_LARGE = ParseErrorRule(
    "number_too_large", lambda number_text: number_text.try_cast("double") > 0
)


def _identity(text: Column) -> Column:
    return text


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def _extract_number(text: Column) -> Column:
    """Extract the number from text such as ``€ 1 200.50``, as a string to preserve precision.

    Exponents are recognised before letters are discarded; otherwise ``1.2E7`` would be 1.27.
    """
    return F.coalesce(
        extract(text, padded(f"{_PLAIN_NUMBER_PATTERN}|{_SCIENTIFIC_NUMBER_PATTERN}")),
        extract(
            F.regexp_replace(text, "[^0-9.-]+", ""), exactly(_PLAIN_NUMBER_PATTERN)
        ),
    )


def _to_decimal(number_text: Column, decimal_type: str) -> Column:
    """Round to ``decimal_type``, guarding against extreme exponents that the cast would expand."""
    magnitude = F.abs(number_text.try_cast("double"))
    return (
        F.when(magnitude.between(1e-38, 1e38), number_text)
        .when(magnitude < 1, "0")
        .try_cast(decimal_type)
    )


def _smallint_converter(min_value: int, max_value: int) -> ColumnTransform:
    def convert(number_text: Column) -> Column:
        # Casting to a decimal rounds, whereas casting to an integer would truncate.
        rounded = _to_decimal(number_text, "decimal(9,0)")
        return F.when(
            rounded.between(min_value, max_value), rounded.try_cast("smallint")
        )

    return convert


def amount_parser(decimal_type: str) -> ColumnParser:
    """Build a parser for ``decimal_type``. Negative values become null, even if they round to 0."""

    def convert(number_text: Column) -> Column:
        return F.when(
            ~number_text.rlike("^-[0.]*+[1-9]"), _to_decimal(number_text, decimal_type)
        )

    return ColumnParser(_extract_number, convert, NUMBER_TOO_LARGE)


def bounded_int_parser(min_value: int, max_value: int) -> ColumnParser:
    """Build a parser that rounds to a smallint. Results outside the inclusive bounds become null."""
    return ColumnParser(_extract_number, _smallint_converter(min_value, max_value))


TEXT = ColumnParser(F.trim, lambda text: F.when(text != "", text))
FLAG = ColumnParser(
    _identity, lambda text: parse_boolean(text, TRUE_VALUES, FALSE_VALUES, exactly)
)
TIME = ColumnParser(_identity, normalize.timestamp, MALFORMED_TIME)
COUNT = ColumnParser(
    _extract_number, _smallint_converter(0, 2**15 - 1), NUMBER_TOO_LARGE
)
POSTCODE = ColumnParser(
    _extract_digits, lambda digits: F.lpad(extract(digits, exactly(".{1,5}")), 5, "0")
)
# All digits are concatenated, so "vers 1990" is a valid year and "2004.0" is not.
YEAR = ColumnParser(
    lambda text: extract(_extract_digits(text), "(.+)"),
    _smallint_converter(*YEAR_RANGE),
)
