"""Expressions and predicates for string columns."""

import operator
import string
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_replace,
    substring_index,
    translate,
    trim,
    when,
)

from parcelworks.functions.columns import ColumnOrName, column


def contains_any(text: ColumnOrName, words: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of ``words`` as a case-sensitive substring."""
    return reduce(
        operator.or_, (column(text).contains(word) for word in words), lit(False)
    )


def isin_ignore_case(text: ColumnOrName, values: Iterable[str]) -> Column:
    """Check whether ``text`` is in ``values``, ignoring case. Return null for null input."""
    return lower(text).isin([value.lower() for value in values])


def to_string_or_default(col: ColumnOrName, default: str) -> Column:
    """Cast ``col`` to string, replacing null with ``default``."""
    return coalesce(column(col).cast("string"), lit(default))


def parse_id(text: ColumnOrName) -> Column:
    """Parse ``text`` as a long if it consists solely of 1 to 18 digits; otherwise return null."""
    return when(column(text).rlike(r"\A[0-9]{1,18}\z"), column(text).try_cast("long"))


def canonical_id(text: ColumnOrName) -> Column:
    """Normalize an ID by trimming spaces and uppercasing ASCII letters."""
    return translate(trim(text), string.ascii_lowercase, string.ascii_uppercase)


def message_template(text: ColumnOrName) -> Column:
    """Lowercase text, replace numbers with ``#`` and normalize whitespace so that similar messages compare equal."""
    masked_text = regexp_replace(lower(to_string_or_default(text, "")), "[0-9]+", "#")
    return trim(regexp_replace(masked_text, r"[ \t\r\n]+", " "))


def extract_blob_attribute(blob: ColumnOrName, name: str) -> Column:
    """Extract the last value of a string attribute from a booking blob, or null if it is missing.

    Uses substring search, which is much cheaper than parsing and also works on truncated blobs.
    """
    marker = f'"name":"{name}","type":"string","value":"'
    value = substring_index(substring_index(blob, marker, -1), '"', 1)
    return when(column(blob).contains(marker), value)
