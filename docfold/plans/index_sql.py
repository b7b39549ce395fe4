"""DuckDB SQL stating what the index jobs return."""

from docfold.plans.documents_sql import FILM_INDEX_DOCUMENTS_SQL

SOURCE_IDS_SQL = "SELECT DISTINCT id FROM film_work"

INDEX_IDS_SQL = "SELECT DISTINCT id FROM film_index"

INDEX_COUNT_SQL = "SELECT count(DISTINCT id) AS documents FROM film_index"

INDEX_PAGE_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY TRY_CAST(created AS TIMESTAMP) ASC NULLS LAST, id) - 1 AS BIGINT) AS position,
         id, created
  FROM film_index
) WHERE position BETWEEN 30 AND 44
"""

STALE_IDS_SQL = """
SELECT DISTINCT i.id FROM film_index i
WHERE NOT EXISTS (SELECT 1 FROM film_work f WHERE f.id = i.id)
"""

UNINDEXED_FILMS_SQL = """
SELECT f.id, f.modified FROM film_work f
WHERE NOT EXISTS (SELECT 1 FROM film_index i WHERE i.id = f.id)
"""

_FIELDS = [
    "actors", "actors_names", "created", "description", "directors", "directors_names",
    "genre", "modified", "rating", "title", "type", "writers", "writers_names",
]
_ARRAYS = {"actors", "actors_names", "directors", "directors_names", "genre", "writers", "writers_names"}


def _differs(field: str) -> str:
    if field in _ARRAYS:
        return f"list_sort(list_distinct(s.{field})) IS DISTINCT FROM list_sort(list_distinct(d.{field}))"
    return f"s.{field} IS DISTINCT FROM d.{field}"


INDEX_DRIFT_SQL = f"""
SELECT id, fields FROM (
  SELECT s.id, list_filter([{", ".join(f"CASE WHEN {_differs(c)} THEN '{c}' END" for c in _FIELDS)}],
                           lambda x: x IS NOT NULL) AS fields
  FROM film_index s JOIN ({FILM_INDEX_DOCUMENTS_SQL}) d ON d.id = s.id
) WHERE len(fields) > 0
"""
