"""Text expressions for cleansing coded and free-form values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiermart.functions._cols import ColumnOrName, col

UNKNOWN = "n/a"


def normalized_code(c: ColumnOrName) -> Column:
    """A code with surrounding spaces removed and upper-cased."""
    return F.upper(F.trim(col(c)))


def decode(c: ColumnOrName, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map a code to its label after trimming and upper-casing it.

    ``mapping`` keys are upper-case codes; NULL and unknown codes give ``default``.
    """
    key = normalized_code(c)
    expr = None
    for code, label in mapping.items():
        cond = key == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def standardize(c: ColumnOrName, aliases: Mapping[str, str], blank: str = UNKNOWN) -> Column:
    """Canonical names for known aliases; blank or NULL becomes ``blank``.

    Alias keys are upper-case and compared with the trimmed, upper-cased value.
    Anything else passes through trimmed, keeping its own case and spelling.
    """
    trimmed = F.trim(col(c))
    key = F.upper(trimmed)
    expr = F.when(trimmed.isNull() | (trimmed == F.lit("")), F.lit(blank))
    for alias, name in aliases.items():
        expr = expr.when(key == F.lit(alias), F.lit(name))
    return expr.otherwise(trimmed)


def strip_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched without regard to case."""
    c = col(c)
    n = len(prefix)
    return F.when(
        F.upper(F.substring(c, 1, n)) == F.lit(prefix.upper()),
        F.substring(c, n + 1, 2_147_483_647),
    ).otherwise(c)


def remove_all(c: ColumnOrName, text: str) -> Column:
    """Remove every occurrence of ``text``."""
    return F.replace(col(c), F.lit(text), F.lit(""))


def join_key(c: ColumnOrName) -> Column:
    """A text key compared without regard to case or trailing spaces."""
    return F.upper(F.rtrim(col(c)))


def concat_nullsafe(*parts: ColumnOrName) -> Column:
    """Concatenation where a NULL part counts as empty text."""
    return F.concat_ws("", *[col(p) for p in parts])


def text_length(c: ColumnOrName) -> Column:
    """Length in Unicode code points, spaces included."""
    return F.char_length(col(c))
