"""DuckDB SQL stating what the change-set jobs return, for the default mark."""

from docfold.plans.documents_sql import FILM_WIDE_ROWS_SQL, index_documents_sql

MARK_SQL = "TIMESTAMP '2021-06-01 00:00:00'"

CHANGED_FILMS_SQL = f"SELECT id, modified FROM film_work WHERE modified > {MARK_SQL}"

CHANGED_PERSONS_SQL = f"SELECT id, modified FROM person WHERE modified > {MARK_SQL}"

CHANGED_GENRES_SQL = f"SELECT id, modified FROM genre WHERE modified > {MARK_SQL}"

_VIA_PERSON = f"""EXISTS (SELECT 1 FROM person_film_work pfw JOIN person p ON p.id = pfw.person_id
  WHERE pfw.film_work_id = f.id AND p.modified > {MARK_SQL})"""

_VIA_GENRE = f"""EXISTS (SELECT 1 FROM genre_film_work gfw JOIN genre g ON g.id = gfw.genre_id
  WHERE gfw.film_work_id = f.id AND g.modified > {MARK_SQL})"""

FILMS_BY_CHANGED_PERSON_SQL = f"SELECT f.id FROM film_work f WHERE {_VIA_PERSON}"

FILMS_BY_CHANGED_GENRE_SQL = f"SELECT f.id FROM film_work f WHERE {_VIA_GENRE}"

AFFECTED_FILMS_SQL = f"""
SELECT * FROM (
  SELECT f.id, coalesce(f.modified > {MARK_SQL}, false) AS direct,
         {_VIA_PERSON} AS via_person, {_VIA_GENRE} AS via_genre
  FROM film_work f
) WHERE direct OR via_person OR via_genre
"""


def _oldest(table: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY modified, id) AS INTEGER) AS rank, id, modified
FROM {table} WHERE modified > {MARK_SQL}
QUALIFY row_number() OVER (ORDER BY modified, id) <= 100
"""


OLDEST_CHANGED_PERSONS_SQL = _oldest("person")

OLDEST_CHANGED_GENRES_SQL = _oldest("genre")

OLDEST_AFFECTED_FILMS_SQL = f"""
SELECT 'person' AS branch,
       CAST(row_number() OVER (ORDER BY modified ASC NULLS LAST, id) AS INTEGER) AS rank, id, modified
FROM film_work f WHERE {_VIA_PERSON}
QUALIFY row_number() OVER (ORDER BY modified ASC NULLS LAST, id) <= 100
UNION ALL
SELECT 'genre' AS branch,
       CAST(row_number() OVER (ORDER BY modified ASC NULLS LAST, id) AS INTEGER) AS rank, id, modified
FROM film_work f WHERE {_VIA_GENRE}
QUALIFY row_number() OVER (ORDER BY modified ASC NULLS LAST, id) <= 100
"""

CHANGE_FANOUT_SQL = f"""
SELECT 'person' AS kind, p.id,
  (SELECT count(DISTINCT pfw.film_work_id) FROM person_film_work pfw
   WHERE pfw.person_id = p.id AND EXISTS (SELECT 1 FROM film_work f WHERE f.id = pfw.film_work_id)) AS films
FROM person p WHERE p.modified > {MARK_SQL}
UNION ALL
SELECT 'genre' AS kind, g.id,
  (SELECT count(DISTINCT gfw.film_work_id) FROM genre_film_work gfw
   WHERE gfw.genre_id = g.id AND EXISTS (SELECT 1 FROM film_work f WHERE f.id = gfw.film_work_id)) AS films
FROM genre g WHERE g.modified > {MARK_SQL}
"""

FILMS_BY_NEW_LINKS_SQL = f"""
SELECT * FROM (
  SELECT f.id,
    EXISTS (SELECT 1 FROM person_film_work pfw WHERE pfw.film_work_id = f.id AND pfw.created > {MARK_SQL}) AS via_credit,
    EXISTS (SELECT 1 FROM genre_film_work gfw WHERE gfw.film_work_id = f.id AND gfw.created > {MARK_SQL}) AS via_genre
  FROM film_work f
) WHERE via_credit OR via_genre
"""

HIGH_WATER_MARKS_SQL = f"""
SELECT 'film_work' AS source, coalesce(max(modified) FILTER (WHERE modified > {MARK_SQL}), {MARK_SQL}) AS high_water FROM film_work
UNION ALL
SELECT 'person', coalesce(max(modified) FILTER (WHERE modified > {MARK_SQL}), {MARK_SQL}) FROM person
UNION ALL
SELECT 'genre', coalesce(max(modified) FILTER (WHERE modified > {MARK_SQL}), {MARK_SQL}) FROM genre
"""

_AFFECTED_IDS = f"SELECT id FROM ({AFFECTED_FILMS_SQL})"

SCOPED_WIDE_ROWS_SQL = f"SELECT * FROM ({FILM_WIDE_ROWS_SQL}) w WHERE w.id IN ({_AFFECTED_IDS})"

SYNC_DELTA_SQL = index_documents_sql(SCOPED_WIDE_ROWS_SQL)
