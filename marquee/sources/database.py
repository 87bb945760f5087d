"""Writing rows to a relational database so that a repeated write adds nothing."""

from __future__ import annotations

import importlib
from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from typing import Any

from pyspark.sql import DataFrame, Row

_ROWS_AT_ONCE = 1000


def upsert_statement(table: str, columns: Sequence[str], keys: Sequence[str], mark: str = "%s") -> str:
    """SQL that inserts one row or, where its key is there already, replaces the other columns.

    ``mark`` is the driver's placeholder.  ``keys`` must have a unique index.
    """
    quoted = lambda names: ", ".join('"' + n.replace('"', '""') + '"' for n in names)
    others = [c for c in columns if c not in keys]
    update = ", ".join(f"{quoted([c])} = excluded.{quoted([c])}" for c in others)
    action = f"DO UPDATE SET {update}" if others else "DO NOTHING"
    return (f"INSERT INTO {table} ({quoted(columns)}) VALUES ({', '.join([mark] * len(columns))}) "
            f"ON CONFLICT ({quoted(keys)}) {action}")


def upsert_rows(rows: DataFrame, connect: Callable[[], Any], table: str, keys: Sequence[str], mark: str = "%s") -> None:
    """Write ``rows`` from parallel tasks, one connection and one transaction each.

    ``connect`` returns a DB-API connection and runs on the executors.  A task
    or batch that runs again finds its keys and changes nothing.
    """
    statement = upsert_statement(table, rows.columns, keys, mark)

    def write(part: Iterator[Row]) -> None:
        connection = connect()
        try:
            cursor = connection.cursor()
            for some in batched(part, _ROWS_AT_ONCE):
                cursor.executemany(statement, [tuple(row) for row in some])
            connection.commit()
        finally:
            connection.close()

    rows.foreachPartition(write)


def named_function(name: str) -> Callable:
    """The function that ``module:function`` names."""
    module, _, function = name.partition(":")
    return getattr(importlib.import_module(module), function)
