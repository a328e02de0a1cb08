"""Forgiving readers for cells of a raw feed. What cannot be read becomes null; nothing raises."""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F

from mansard.functions.text import exactly, extract, padded, strip, parse_boolean

# English and French spellings of a flag.
TRUE_VALUES = ("true", "t", "yes", "y", "1", "vrai", "oui")
FALSE_VALUES = ("false", "f", "no", "n", "0", "faux", "non")

# The code stored for an advert whose transaction, type or subtype is not known.
UNKNOWN_CODE = "nan"

# Area units: sqft, sq.ft, ft2 and ft^2 with their size in square metres; m2 and m^2.
SQUARE_FEET_PATTERN = r"(?i)(?<![a-z])(?:sq *\.? *ft\.?|ft *\^? *2(?![0-9]))"
SQUARE_METRES_PER_SQUARE_FOOT = 0.092903
SQUARE_METRES_PATTERN = r"(?i)(?<![a-z])m\^?2(?![0-9])"

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
ISO_TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?)?"
)


def flag(text: Column) -> Column:
    """``' OUI '`` is true, ``'Faux'`` is false and ``'maybe'`` is null."""
    return parse_boolean(text, TRUE_VALUES, FALSE_VALUES, padded)


def strip_code_prefix(text: Column, unknown: str | None = UNKNOWN_CODE) -> Column:
    """The last part of a dotted code: ``ITEM_TYPE.HOUSE.VILLA`` is ``VILLA``.

    A missing code becomes ``unknown``, which keeps it from being filled with the commonest one.
    """
    return F.coalesce(strip(F.substring_index(text, ".", -1)), F.lit(unknown))


def finite(value: Column) -> Column:
    """Null in place of NaN and the infinities."""
    return F.when(F.abs(value) < inf, value)


def number(text: Column) -> Column:
    """A finite double. Commas group digits where there is a dot, and mark decimals otherwise."""
    # Most cells are plain digits, and testing for that first saves a third of the time.
    is_plain = text.rlike(r"^[0-9]{1,18}+\.?+[0-9]*+\z")
    return F.when(is_plain, text.try_cast("double")).otherwise(
        _parse_finite_double(text)
    )


def _parse_finite_double(text: Column) -> Column:
    comma = F.when(F.contains(text, F.lit(".")), "").otherwise(".")
    value = extract(
        F.replace(text, F.lit(","), comma), padded(DECIMAL_PATTERN)
    ).try_cast("double")
    # 1e999 overflows. The remainder makes that NaN and, unlike ``finite``, parses only once.
    return F.nanvl(value % inf, F.lit(None))


def whole(value: Column) -> Column:
    """The nearest long, halves going to the even neighbour; null if there is no such long."""
    return F.rint(value).try_cast("long")


def area(text: Column) -> Column:
    """Square metres from text such as ``environ 12,5 m2`` or ``100 sq. ft``. Signs are ignored."""
    size = _parse_finite_double(
        F.regexp_replace(
            text, f"{SQUARE_FEET_PATTERN}|{SQUARE_METRES_PATTERN}|[^0-9.,]", ""
        )
    )
    converted = F.bround(size * SQUARE_METRES_PER_SQUARE_FOOT, 6)
    return F.when(text.rlike(SQUARE_FEET_PATTERN), converted).otherwise(size)


def postcode(text: Column) -> Column:
    """The first run of five digits; failing that, all digits if there are five, or four after a 0.

    This undoes what happens to postcodes that have been through a numeric column: ``1020.0`` is
    ``01020``.
    """
    digits = F.regexp_replace(strip(text), r"\.0\z|[^0-9]", "")
    repaired = F.lpad(extract(digits, exactly(".{4,5}")), 5, "0")
    return F.coalesce(extract(text, "([0-9]{5})"), repaired)


def timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """An ISO 8601 date or time, or else one in any of the datetime ``formats``.

    Formats are never guessed, because ``01/02/2024`` can be either of two days. Times without an
    offset are read in the session's time zone.
    """
    iso = extract(text, padded(ISO_TIMESTAMP_PATTERN)).try_cast("timestamp")
    return F.coalesce(
        iso, *(F.try_to_timestamp(strip(text), F.lit(form)) for form in formats)
    )
