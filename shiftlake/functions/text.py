"""String helpers for blanks, null markers, pipe-delimited lists, names and search patterns."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftlake.schemas import TEXT_LIST

# Sentinel value that the time clocks write for a missing comment.
NULL_MARKER = "[NULL]"


def text_array(values: Iterable[str]) -> Column:
    """Build a string array literal. Values must not contain commas."""
    return F.split(F.lit(",".join(values)), ",")


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null, without trimming first."""
    return F.when(text != "", text)


def marker_to_null(text: Column) -> Column:
    """Replace exact matches of the null marker with null."""
    return F.when(text != NULL_MARKER, text)


def is_missing(text: Column) -> Column:
    """Return whether ``text`` is null or empty. The result is never null."""
    return text.isNull() | (text == "")


def split_pipe_list(text: Column) -> Column:
    """Split on pipes, stripping whitespace around each pipe. An empty string gives an empty array.

    Order, duplicates and empty items are preserved. Most values have no pipe and skip the regex.
    """
    items = F.split(F.regexp_replace(text, r"\s*\|\s*", "|"), r"\|")
    return (
        F.when(text.contains("|"), items)
        .when(text != "", F.array(text))
        .when(text == "", F.array().cast(TEXT_LIST))
    )


def strip_department_prefix(name: Column, department_id: Column) -> Column:
    """Strip the case-insensitive "id - " prefix from a department name; null if either is null."""
    escaped_id = F.regexp_replace(department_id, r"\p{Punct}", r"\\$0")
    prefix_pattern = F.concat(F.lit("(?iu)^"), escaped_id, F.lit(r"\s*-\s*"))
    return F.trim(F.regexp_replace(name, prefix_pattern, F.lit("")))


def full_name(first: Column, middle: Column, last: Column) -> Column:
    """Join name parts with spaces. Nulls are skipped; empty strings still add a separator."""
    return F.concat_ws(" ", first, middle, last)


def matches_search(text: Column, search: str) -> Column:
    """Return whether ``text`` contains ``search``, ignoring case.

    ``%`` matches any sequence of characters and ``_`` matches one. A backslash escapes the next
    character; Spark only accepts it before a wildcard or another backslash, so others are dropped.
    """
    pattern = re.sub(
        r"\\(.)",
        lambda match: match[0] if match[1] in "%_\\" else match[1],
        f"%{search}%",
        flags=re.DOTALL,
    )
    return text.ilike(pattern)
