"""Column expressions for raw text: missing markers and strict number parsing.

A raw field is missing when it is null, empty or exactly ``\\N``.  A number
field is valid when, after trimming surrounding spaces, it is an optionally
signed decimal integer within int range; a decimal field is digits with an
optional point and fraction.  Anything else is invalid, never coerced.

Each rule exists as SQL text (``*_sql``, for building wide projections in one
call) and as a Column over a named field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field values that mean "no value" in the dumps.
MISSING_MARKERS = ("", "\\N")

# \z, unlike $, does not match before a line break at the end.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[0-9]+([.][0-9]+)?\z"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def missing_sql(name: str, markers=MISSING_MARKERS) -> str:
    """SQL: the field, or NULL when it is a missing marker as a whole."""
    c = quote(name)
    return f"CASE WHEN {c} IN ({', '.join(_literal(m) for m in markers)}) THEN NULL ELSE {c} END"


def valid_sql(name: str, kind: str) -> str:
    """SQL: true when the present field parses as ``kind``; NULL when missing."""
    text = f"trim({missing_sql(name)})"
    if kind == "int":
        return f"({text} RLIKE {_literal(INT_PATTERN)} AND try_cast({text} AS INT) IS NOT NULL)"
    if kind == "decimal":
        return f"({text} RLIKE {_literal(DECIMAL_PATTERN)} AND try_cast({text} AS DOUBLE) IS NOT NULL)"
    return "TRUE"


def invalid_sql(name: str, kind: str) -> str:
    """SQL: true when the field is present but not a valid number of ``kind``."""
    if kind not in ("int", "decimal"):
        return "FALSE"
    return f"({missing_sql(name)} IS NOT NULL AND NOT coalesce({valid_sql(name, kind)}, FALSE))"


def parse_sql(name: str, kind: str) -> str:
    """SQL: the typed value of a field, NULL when missing or invalid."""
    if kind == "int":
        return f"CASE WHEN {valid_sql(name, kind)} THEN CAST(trim({missing_sql(name)}) AS INT) END"
    if kind == "decimal":
        return f"CASE WHEN {valid_sql(name, kind)} THEN CAST(trim({missing_sql(name)}) AS DOUBLE) END"
    return missing_sql(name)


def cast_sql(name: str, kind: str) -> str:
    """SQL: the typed value of a field already known to be missing or valid."""
    kinds = {"int": "INT", "decimal": "DOUBLE"}
    return f"try_cast(trim({missing_sql(name)}) AS {kinds[kind]})" if kind in kinds else missing_sql(name)


def is_missing(col: Column, markers=MISSING_MARKERS) -> Column:
    return col.isNull() | col.isin(*markers)


def missing_to_null(col: Column, markers=MISSING_MARKERS) -> Column:
    """The field itself, or NULL when it is a missing marker as a whole."""
    return F.when(~col.isin(*markers), col)


def is_invalid(name: str, kind: str) -> Column:
    return F.expr(invalid_sql(name, kind))


def parse(name: str, kind: str) -> Column:
    return F.expr(parse_sql(name, kind))
