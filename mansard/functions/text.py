"""String column helpers for whitespace, missing values, regex matching and fingerprinting."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers written by spreadsheets, databases and DataFrame libraries.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DIGEST_LENGTH = 64


def strip(text: Column) -> Column:
    """Remove Unicode whitespace from both ends. Spark's ``trim`` removes plain spaces only."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def exactly(pattern: str) -> str:
    """Anchor ``pattern`` to match the entire string and capture it as group 1."""
    return rf"^({pattern})\z"


def padded(pattern: str) -> str:
    """Like ``exactly``, but allow leading and trailing Unicode whitespace."""
    return rf"^\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+\z"


def extract(text: Column, pattern: str) -> Column:
    """Return group 1 of the first match, or null if there is no match.

    ``regexp_substr`` expands to two copies of its argument, which doubles the generated code at
    each level of nesting until a wide projection no longer compiles.
    """
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def parse_boolean(
    text: Column,
    true_values: Sequence[str],
    false_values: Sequence[str],
    anchor_fn: Callable[[str], str],
) -> Column:
    """Parse case-insensitive boolean literals. ``anchor_fn`` is ``exactly`` or ``padded``."""

    def matches_any(values: Sequence[str]) -> Column:
        return text.rlike("(?i)" + anchor_fn("|".join(map(re.escape, values))))

    return F.when(matches_any(false_values), False).when(matches_any(true_values), True)


def fingerprint(text: Column) -> Column:
    """Return a key of at most 64 bytes, for counting distinct values without shuffling full text.

    Long strings are replaced by the SHA-256 of the whole string. Unhashed strings are always
    shorter than a digest, so the two cannot collide.
    """
    return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )
