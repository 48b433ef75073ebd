"""Splitting and joining delimited record lines.

Every function here returns a Spark ``Column`` built from built-in
expressions, so the work runs inside the JVM (and inside whole-stage
codegen where Spark supports it).

Quote-aware splitting follows RFC 4180 with the leniency of common
readers:

* a field that starts with ``"`` is quoted; it runs to the first ``"``
  that is not part of a doubled ``""`` pair, and ``""`` inside it stands
  for one quote;
* text between a closing quote and the next delimiter is kept literally;
* a quote inside an unquoted field is an ordinary character;
* a quoted field with no closing quote makes the line malformed; it is
  read as running to the end of the line.

No field is trimmed. An empty line is one empty field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = "\\N"


def _class_escape(sep: str) -> str:
    if len(sep) != 1:
        raise ValueError(f"separator must be one character, got {sep!r}")
    return sep if sep.isalnum() else "\\" + sep


def _field_patterns(sep: str) -> tuple[str, str, str]:
    s = _class_escape(sep)
    # The quoted body is written as runs of non-quotes separated by doubled
    # quotes, with possessive quantifiers: matching stays linear on long
    # fields and never backtracks into a "" pair.
    quoted = f'"[^"]*+(?:""[^"]*+)*+"[^{s}]*+'
    unquoted = f'[^{s}"][^{s}]*+'
    # A quote that is never closed runs to the end of the line.
    unterminated = '"[\\s\\S]*+'
    return quoted, unquoted, unterminated


_CLOSED = '(?s)^"([^"]*+(?:""[^"]*+)*+)"(.*)$'


def raw_quoted_fields(line: Column, sep: str = ",") -> Column:
    """Raw field tokens of ``line`` (quotes still in place).

    Each match starts at a delimiter of ``sep + line``, so no match is
    empty, and the alternatives are tried so that consecutive matches
    always tile the whole line.
    """
    quoted, unquoted, unterminated = _field_patterns(sep)
    pattern = f"{_class_escape(sep)}((?:{quoted}|{unquoted}|{unterminated}|))"
    return F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(pattern), 1)


def _is_closed(token: Column) -> Column:
    return token.rlike(_CLOSED)


def _unquote(token: Column) -> Column:
    closed = F.concat(
        F.regexp_replace(F.regexp_extract(token, _CLOSED, 1), '""', '"'),
        F.regexp_extract(token, _CLOSED, 2),
    )
    open_rest = F.regexp_replace(F.substring(token, 2, 1 << 30), '""', '"')
    return F.when(~token.startswith('"'), token).when(_is_closed(token), closed).otherwise(open_rest)


def split_quoted(line: Column, sep: str = ",") -> Column:
    """Parse ``line`` into ``struct<fields: array<string>, well_quoted: boolean>``.

    Lines without a double quote take the plain ``split`` path; only the
    rest pay for the regular expression. ``fields`` holds unquoted text;
    ``\\N`` is not resolved here (see :func:`resolve_nulls`). A line with
    an unterminated quoted field has ``well_quoted`` false; its fields are
    still given, the open field running to the end of the line.
    """
    has_quote = F.instr(line, '"') > 0
    tokens = F.when(has_quote, raw_quoted_fields(line, sep))
    return F.struct(
        F.when(has_quote, F.transform(tokens, _unquote)).otherwise(split_plain(line, sep)).alias("fields"),
        F.when(has_quote, ~F.exists(tokens, lambda t: t.startswith('"') & ~_is_closed(t)))
        .otherwise(F.lit(True))
        .alias("well_quoted"),
    )


def _split_regex(sep: str) -> str:
    return sep if sep.isalnum() else "\\" + sep


def split_plain(line: Column, sep: str = ",") -> Column:
    """Split at every ``sep``; quotes have no meaning. Keeps trailing empties."""
    return F.split(line, _split_regex(sep), -1)


def resolve_nulls(fields: Column, marker: str = NULL_MARKER) -> Column:
    """Replace fields equal to the NULL marker by NULL."""
    return F.transform(fields, lambda f: F.when(f == marker, F.lit(None)).otherwise(f))


def field(fields: Column, position: int) -> Column:
    """Field at 1-based ``position``; NULL when the array is shorter."""
    return F.get(fields, position - 1)


def quote_field(value: Column, sep: str = ",", also_line_breaks: bool = False) -> Column:
    """Quote ``value`` (doubling inner quotes) when it holds ``sep`` or a quote.

    With ``also_line_breaks`` a CR or LF also triggers quoting.
    """
    specials = _class_escape(sep) + '"' + ("\\r\\n" if also_line_breaks else "")
    return F.when(
        value.rlike(f"[{specials}]"),
        F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')),
    ).otherwise(value)


def join_fields(values: list[Column] | Column, sep: str = ",", null_as: str | None = None) -> Column:
    """Join field texts with ``sep``; NULL becomes ``null_as`` (never dropped).

    ``values`` is a list of string columns or one ``array<string>`` column.
    """
    if isinstance(values, Column):
        arr = values
    else:
        arr = F.array(*values)
    if null_as is not None:
        arr = F.transform(arr, lambda f: F.coalesce(f, F.lit(null_as)))
    return F.array_join(arr, sep)
