"""Text normalisation used by the reports and quality checks.

All functions are built-in Spark expressions, so they run inside
whole-stage code generation rather than in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.functions.columns import as_column
from basketry.sources.schemas import CATEGORIES, STATUSES

# Characters that separate words: anything that is not a Unicode letter or digit.
WORD_SEPARATOR = r"[^\p{L}\p{Nd}]+"

# Outer white space, Unicode spaces included.
_OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
_INNER_SPACE = r"[\s\p{Z}]+"


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First name, one space, last name as stored; null when either is null."""
    return F.concat(as_column(first), F.lit(" "), as_column(last))


def strip_outer_space(value: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(as_column(value), _OUTER_SPACE, "")


def collapse_space(value: Column | str) -> Column:
    """Trim outer white space and reduce inner runs of it to one space."""
    return F.regexp_replace(strip_outer_space(value), _INNER_SPACE, " ")


def normalized_email(value: Column | str = "email") -> Column:
    """Email without outer white space, lower-cased; null when nothing is left."""
    cleaned = F.lower(strip_outer_space(value))
    return F.when(cleaned != "", cleaned)


def _canonical(value: Column, names: list[str]) -> Column:
    lookup = F.create_map(*[item for name in names for item in (F.lit(name.lower()), F.lit(name))])
    return F.element_at(lookup, value)


def canonical_category(value: Column | str = "category") -> Column:
    """One of the five category names, ignoring case and spacing; else null."""
    return _canonical(F.lower(collapse_space(value)), CATEGORIES)


def canonical_status(value: Column | str = "status") -> Column:
    """One of the five order statuses, ignoring case and outer spaces; else null."""
    return _canonical(F.lower(strip_outer_space(value)), STATUSES)


def words(value: Column | str) -> Column:
    """Lower-cased words of a text: runs of Unicode letters and digits."""
    pieces = F.split(F.lower(as_column(value)), WORD_SEPARATOR)
    return F.filter(pieces, lambda piece: piece != "")


def word_set(value: Column | str) -> Column:
    """The distinct words of a text, sorted."""
    return F.array_sort(F.array_distinct(words(value)))


def phone_key(value: Column | str = "phone") -> Column:
    """The last ten digits of a phone number, when it has at least ten."""
    digits = F.regexp_replace(as_column(value), r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))
