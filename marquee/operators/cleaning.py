"""Typing raw text tables and row-level cleaning."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.cleaning import MISSING_MARKERS, invalid_sql, missing_to_null, cast_sql, quote

_SQL_TYPES = {"int": "INT", "decimal": "DOUBLE", "text": "STRING"}


class Typed(NamedTuple):
    """A typed table and the raw rows it left out, each with the first invalid column."""

    typed: DataFrame
    quarantine: DataFrame


def check_columns(df: DataFrame, expected: Sequence[str]) -> None:
    """Fail when ``df`` does not have exactly the expected column names, in order."""
    actual = list(df.columns)
    if actual != list(expected):
        raise ValueError(f"column mismatch: expected {list(expected)}, got {actual}")


def check_schema(df: DataFrame, expected: T.StructType) -> None:
    """Fail when names, order or types differ from ``expected`` (nullability is ignored)."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if got != want:
        raise ValueError(f"schema mismatch: expected {want}, got {got}")


def normalize_nulls(df: DataFrame, columns: Iterable[str] | None = None,
                    markers: Sequence[str] = MISSING_MARKERS) -> DataFrame:
    """Turn whole-field missing markers into NULL in the given string columns."""
    targets = set(columns if columns is not None else
                  [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)])
    return df.select(*[missing_to_null(F.col(c), markers).alias(c) if c in targets else F.col(c)
                       for c in df.columns])


def first_invalid_sql(layout: Sequence[tuple[str, str]]) -> str:
    """SQL: name of the first number column holding an invalid value, or NULL."""
    checks = [f"WHEN {invalid_sql(name, kind)} THEN '{name}'" for name, kind in layout if kind != "text"]
    return f"CASE {' '.join(checks)} END" if checks else "CAST(NULL AS STRING)"


def type_columns(df: DataFrame, layout: Sequence[tuple[str, str]],
                 rename: Mapping[str, str] | None = None) -> Typed:
    """Type a raw text table by its declared layout.

    ``layout`` lists ``(column, kind)`` in table order, kind being ``text``,
    ``int`` or ``decimal``.  Missing markers become NULL, numbers are parsed
    strictly, and a row with any invalid number goes to the quarantine frame,
    kept raw with the name of its first invalid column.
    """
    check_columns(df, [name for name, _ in layout])
    rename = dict(rename or {})
    flagged = df.selectExpr("*", f"{first_invalid_sql(layout)} AS _invalid_column")
    typed = (flagged.filter("_invalid_column IS NULL")
             .selectExpr(*[f"CAST({cast_sql(name, kind)} AS {_SQL_TYPES[kind]}) AS {quote(rename.get(name, name))}"
                           for name, kind in layout]))
    quarantine = (flagged.filter("_invalid_column IS NOT NULL")
                  .withColumnRenamed("_invalid_column", "invalid_column"))
    return Typed(typed, quarantine)


def complete_cases(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows in which every given field (default: all) is non-null.

    A null struct field or a NaN is not treated specially: only SQL NULL
    removes a row.
    """
    cols = list(columns if columns is not None else df.columns)
    if not cols:
        return df
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def fill_defaults(df: DataFrame, values: Mapping[str, object] | None = None) -> DataFrame:
    """Replace NULL in numeric columns with 0 of the column's type; strings stay as they are.

    ``values`` overrides the default for named columns.
    """
    values = dict(values or {})
    out = []
    for f in df.schema.fields:
        if f.name in values:
            out.append(F.coalesce(F.col(f.name), F.lit(values[f.name]).cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, T.NumericType):
            out.append(F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop repeated rows over all columns; NULLs compare equal."""
    return df.distinct()
