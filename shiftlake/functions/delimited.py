"""Parse the feeds' CSV dialect with a per-row delimiter.

A field that starts with a double quote extends to its closing quote or the end of the input, and
may contain delimiters, line breaks and doubled quotes. Other quotes and backslashes are literal.
All patterns use possessive quantifiers, so they run in linear time without growing the stack.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PIPE, COMMA = "|", ","

_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'


def sniff_delimiter(first_line: Column) -> Column:
    """Return a pipe if the header line contains one, otherwise a comma."""
    return F.when(first_line.contains(PIPE), PIPE).otherwise(COMMA)


def split_records(text: Column, delimiter: Column) -> Column:
    """Split text with LF line endings into records, skipping empty lines."""

    def split(sep: str) -> Column:
        field_pattern = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^{sep}\n]*+'
        return F.regexp_extract_all(
            text, F.lit(rf"(?=[^\n]){field_pattern}(?:[{sep}]{field_pattern})*+"), 0
        )

    return _branch_on_delimiter(delimiter, split)


def split_fields(record: Column, delimiter: Column) -> Column:
    """Split a record into unquoted fields. Empty fields, including trailing ones, are ''.

    Records with no quotes, or with quotes only around whole fields, use fast paths.
    """

    def split(sep: str) -> Column:
        prefixed = F.concat(F.lit(sep), record)
        field_pattern = F.lit(
            f'[{sep}](?:"({_QUOTED_CONTENT_PATTERN})"?)?+([^{sep}]*+)'
        )
        unquoted = F.zip_with(
            F.regexp_extract_all(prefixed, field_pattern, 1),
            F.regexp_extract_all(prefixed, field_pattern, 2),
            lambda quoted, plain: F.concat(
                F.replace(quoted, F.lit('""'), F.lit('"')), plain
            ),
        )
        has_simple_quoting = record.rlike(
            rf'^(?:(?:"[^"]*+"|[^{sep}"]*+)(?:[{sep}]|\z))*+\z'
        )
        simple_field_pattern = F.lit(f'[{sep}]"?+((?<=")[^"]*+|[^{sep}]*+)')
        return (
            F.when(~record.contains('"'), F.split(record, "\\" + sep))
            .when(
                has_simple_quoting,
                F.regexp_extract_all(prefixed, simple_field_pattern, 1),
            )
            .otherwise(unquoted)
        )

    return _branch_on_delimiter(delimiter, split)


def has_unclosed_quote(line: Column, delimiter: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""

    def ends_inside_quotes(sep: str) -> Column:
        closed_field_pattern = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{sep}]*+[{sep}]'
        return line.rlike(rf'^(?:{closed_field_pattern})*+"{_QUOTED_CONTENT_PATTERN}\z')

    return line.contains('"') & _branch_on_delimiter(delimiter, ends_inside_quotes)


def _branch_on_delimiter(
    delimiter: Column, build_expr: Callable[[str], Column]
) -> Column:
    """Branch on the delimiter, so that each pattern is a constant that is compiled once."""
    return F.when(delimiter == PIPE, build_expr(PIPE)).otherwise(build_expr(COMMA))
