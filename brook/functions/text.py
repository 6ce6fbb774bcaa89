"""Text expressions: line terminators, space tokenizing and tuple rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(line) -> Column:
    """Remove exactly one trailing carriage return, if there is one."""
    c = _col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def lower_ascii(text) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    return F.translate(_col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def utf8_text(binary) -> Column:
    """Decode a UTF-8 binary column to a string (null stays null)."""
    return _col(binary).cast("string")


def space_tokens(line) -> Column:
    """All parts of ``line`` split on the single space, empty ones included."""
    return F.split(_col(line), " ", -1)


def nonempty_space_tokens(line) -> Column:
    """Non-empty parts of ``line`` split on the single space character."""
    return F.filter(space_tokens(line), lambda t: F.length(t) > 0)


def split_like_java(text) -> Column:
    """Split on the single space the way ``String.split(" ")`` does.

    Leading and inner empty tokens are kept, trailing empty tokens are
    dropped, an empty string gives one empty token and an all-space string
    gives none.  Other whitespace, such as a carriage return, stays inside
    the tokens.
    """
    t = _col(text)
    trimmed = F.regexp_replace(t, " +\\z", "")
    return (F.when(t == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def render_value(c) -> Column:
    """A value as tuple text: its string form, or ``null``."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def tuple_text(*cols) -> Column:
    """Render columns as ``(a,b,c)`` without spaces; one column is written bare."""
    if len(cols) == 1:
        return render_value(cols[0])
    return F.concat(F.lit("("), F.concat_ws(",", *[render_value(c) for c in cols]), F.lit(")"))
