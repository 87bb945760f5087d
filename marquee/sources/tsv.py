"""Tab-separated text in and out, with backslash escapes and ``\\N`` for NULL.

Values are read by position as text: quotes are ordinary characters and a
row with the wrong number of fields fails the read.  On output, a backslash,
tab, newline or carriage return inside a value is escaped, so every line
splits back into the same fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"


def read_tsv(spark: SparkSession, path: str, columns: Sequence[str], header: bool = False,
             unescape: bool = False) -> DataFrame:
    """Read tab-separated text by position into string columns.

    Empty fields stay empty strings; ``\\N`` stays as written, for the typing
    step to treat as missing.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = (spark.read.schema(schema)
          .option("sep", "\t").option("quote", "").option("escape", "")
          .option("header", str(header).lower()).option("mode", "FAILFAST")
          .option("nullValue", None).option("emptyValue", "")
          .csv(path))
    if unescape:
        df = df.select(*[_unescape(F.col(c)).alias(c) for c in columns])
    return df


def _escape(col: Column) -> Column:
    out = F.replace(col, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit("\t"), F.lit("\\t"))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


def _unescape(col: Column) -> Column:
    # A doubled backslash is protected first so that \\t stays a backslash and t.
    guard = "\u0000"
    out = F.replace(col, F.lit("\\\\"), F.lit(guard))
    out = F.replace(out, F.lit("\\t"), F.lit("\t"))
    out = F.replace(out, F.lit("\\n"), F.lit("\n"))
    out = F.replace(out, F.lit("\\r"), F.lit("\r"))
    return F.replace(out, F.lit(guard), F.lit("\\"))


def _field_text(field: T.StructField) -> Column:
    col = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        text = _escape(col)
    elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        # Shortest text that reads back to the same double.
        text = col.cast("string")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(NULL_MARKER))


def tsv_lines(df: DataFrame, name: str = "line") -> Column:
    """One escaped tab-separated line per row, NULL written as ``\\N``."""
    return F.concat_ws("\t", *[_field_text(f) for f in df.schema.fields]).alias(name)


def write_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headerless tab-separated text files in one folder."""
    df.select(tsv_lines(df)).write.mode(mode).text(path)
