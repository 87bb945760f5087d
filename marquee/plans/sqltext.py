"""Building blocks of the DuckDB reference queries: the typed dumps as common table expressions.

The reference queries read the raw tables as views named after them and
restate the typing rules in SQL, independently of the Spark code.
"""

from __future__ import annotations

from marquee import film


def missing(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR {col} IN ('', '\\N') THEN NULL ELSE {col} END"


def _valid(col: str, kind: str) -> str:
    m = missing(col)
    if kind == "int":
        return (f"(regexp_full_match(trim({m}), '[+-]?[0-9]+') "
                f"AND TRY_CAST(trim({m}) AS INTEGER) IS NOT NULL)")
    return (f"(regexp_full_match(trim({m}), '[0-9]+(\\.[0-9]+)?') "
            f"AND TRY_CAST(trim({m}) AS DOUBLE) IS NOT NULL)")


def _parsed(col: str, kind: str) -> str:
    if kind == "int":
        return f"TRY_CAST(trim({missing(col)}) AS INTEGER)"
    if kind == "decimal":
        return f"TRY_CAST(trim({missing(col)}) AS DOUBLE)"
    return missing(col)


def row_ok(layout) -> str:
    """SQL condition: every number column is missing or valid."""
    conds = [f"({missing(c)} IS NULL OR {_valid(c, k)})" for c, k in layout if k != "text"]
    return " AND ".join(conds) if conds else "TRUE"


def typed_select(table: str, layout, rename: dict[str, str] | None = None) -> str:
    rename = rename or {}
    cols = ", ".join(f"{_parsed(c, k)} AS \"{rename.get(c, c)}\"" for c, k in layout)
    return f"SELECT {cols} FROM {table} WHERE {row_ok(layout)}"


TYPED_TITLES = typed_select("title_basics", film.TITLE_BASICS)
TYPED_RATINGS = typed_select("title_ratings", film.TITLE_RATINGS)
TYPED_CREDITS = typed_select("title_principals", film.TITLE_PRINCIPALS)
TYPED_PERSONS = typed_select("name_basics", film.NAME_BASICS, {"primaryName": "name"})

# Common table expressions for the typed dumps, distinct credits and genre pairs.
TYPED_CTES = f"""
typed_titles AS ({TYPED_TITLES}),
typed_ratings AS ({TYPED_RATINGS}),
typed_credits AS ({TYPED_CREDITS}),
typed_persons AS ({TYPED_PERSONS}),
credits AS (SELECT DISTINCT * FROM typed_credits),
genre_pairs AS (
  SELECT DISTINCT tconst, genre FROM (
    SELECT tconst, unnest(list_distinct(list_filter(string_split(genres, ',')[1:{film.MAX_GENRES}],
                                                    lambda x: x <> ''))) AS genre
    FROM typed_titles WHERE genres IS NOT NULL)),
kept_ratings AS (
  SELECT * FROM typed_ratings
  ORDER BY numVotes DESC NULLS LAST, tconst ASC LIMIT {film.TOP_VOTED})
"""


def with_typed(body: str) -> str:
    """A full query: the typed CTEs followed by more CTEs or the final SELECT."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {TYPED_CTES.strip()},\n{body[5:]}"
    return f"WITH {TYPED_CTES.strip()}\n{body}"
