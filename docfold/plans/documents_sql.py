"""DuckDB SQL stating what the document jobs return, over tables registered as views.

The document SQL joins every film to all its links first and folds the wide
rows afterwards, so it shares nothing with the aggregate-first Spark plan.
"""

# The 29 characters Python's str.isspace() accepts, as DuckDB chr() calls.
TRIM_CHARS_SQL = (
    "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || "
    "chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || "
    "chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || "
    "chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)"
)

REFS_TYPE = "STRUCT(id VARCHAR, name VARCHAR)[]"

FILM_WIDE_ROWS_SQL = """
SELECT f.id, f.title, f.description, f.rating, f.type, f.created, f.modified,
       p.id AS person_id, p.first_name || ' ' || p.last_name AS person_name, pfw.role,
       g.id AS genre_id, g.name AS genre
FROM film_work f
LEFT JOIN person_film_work pfw ON pfw.film_work_id = f.id
LEFT JOIN person p ON p.id = pfw.person_id
LEFT JOIN genre_film_work gfw ON gfw.film_work_id = f.id
LEFT JOIN genre g ON g.id = gfw.genre_id
"""

# Folds wide rows (a relation named wide) into documents with timestamps kept.
_FOLD_SQL = f"""
credits AS (
  SELECT id, role, trim(person_name, {TRIM_CHARS_SQL}) AS name, min(person_id) AS person_id
  FROM wide WHERE role IN ('actor', 'writer', 'director') AND person_name IS NOT NULL
  GROUP BY 1, 2, 3
),
people AS (
  SELECT id,
    list_sort(list({{'id': person_id, 'name': name}}) FILTER (WHERE role = 'actor')) AS actors,
    list_sort(list({{'id': person_id, 'name': name}}) FILTER (WHERE role = 'writer')) AS writers,
    list_sort(list({{'id': person_id, 'name': name}}) FILTER (WHERE role = 'director')) AS directors
  FROM credits GROUP BY id
),
genres AS (
  SELECT id, list_sort(list(DISTINCT {{'id': genre_id, 'name': genre}})) AS genre
  FROM wide WHERE genre IS NOT NULL GROUP BY id
),
films AS (
  SELECT DISTINCT id, title, description, rating, type, created, modified FROM wide
),
docs AS (
  SELECT f.id, f.title, f.description, f.rating, f.type, f.created, f.modified,
    coalesce(g.genre, []::{REFS_TYPE}) AS genre,
    coalesce(p.actors, []::{REFS_TYPE}) AS actors,
    coalesce(p.writers, []::{REFS_TYPE}) AS writers,
    coalesce(p.directors, []::{REFS_TYPE}) AS directors
  FROM films f LEFT JOIN people p ON p.id = f.id LEFT JOIN genres g ON g.id = f.id
)
"""

_DOCUMENT_SELECT = """
SELECT id, title, description, rating, type, created, modified, genre,
  list_transform(actors, lambda x: x.name) AS actors_names, actors,
  list_transform(writers, lambda x: x.name) AS writers_names, writers,
  directors, list_transform(directors, lambda x: x.name) AS directors_names
FROM docs
"""

FILM_DOCUMENTS_SQL = f"WITH wide AS ({FILM_WIDE_ROWS_SQL}), {_FOLD_SQL} {_DOCUMENT_SELECT}"

FOLD_WIDE_ROWS_SQL = FILM_DOCUMENTS_SQL


def _text(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN NULL WHEN strftime({col}, '%f') = '000000' "
        f"THEN strftime({col}, '%Y-%m-%d %H:%M:%S') ELSE strftime({col}, '%Y-%m-%d %H:%M:%S.%f') END"
    )


# Documents in index form over an arbitrary set of wide rows.
def index_documents_sql(wide_sql: str) -> str:
    """Index-form documents (timestamps as text) of the films in ``wide_sql``."""
    return (
        f"WITH wide AS ({wide_sql}), {_FOLD_SQL} "
        f"SELECT id, title, description, rating, type, {_text('created')} AS created, "
        f"{_text('modified')} AS modified, genre, "
        "list_transform(actors, lambda x: x.name) AS actors_names, actors, "
        "list_transform(writers, lambda x: x.name) AS writers_names, writers, "
        "directors, list_transform(directors, lambda x: x.name) AS directors_names FROM docs"
    )


FILM_INDEX_DOCUMENTS_SQL = index_documents_sql(FILM_WIDE_ROWS_SQL)

_NAMED_CREDITS = f"""
SELECT pfw.id AS link_id, pfw.film_work_id, pfw.person_id, pfw.role,
       trim(p.first_name || ' ' || p.last_name, {TRIM_CHARS_SQL}) AS name
FROM person_film_work pfw JOIN person p ON p.id = pfw.person_id
WHERE pfw.role IN ('actor', 'writer', 'director')
  AND p.first_name IS NOT NULL AND p.last_name IS NOT NULL
"""

VALID_CREDITS_SQL = f"""
SELECT c.* FROM ({_NAMED_CREDITS}) c
WHERE EXISTS (SELECT 1 FROM film_work f WHERE f.id = c.film_work_id)
"""


def _people_sql(dedupe_by_name: bool) -> str:
    pick = (
        "SELECT film_work_id, role, name, min(person_id) AS person_id FROM c GROUP BY 1, 2, 3"
        if dedupe_by_name
        else "SELECT DISTINCT film_work_id, role, name, person_id FROM c"
    )
    return f"""
WITH c AS ({_NAMED_CREDITS}), k AS ({pick}),
agg AS (
  SELECT film_work_id,
    list_sort(list({{'id': person_id, 'name': name}}) FILTER (WHERE role = 'actor')) AS actors,
    list_sort(list({{'id': person_id, 'name': name}}) FILTER (WHERE role = 'writer')) AS writers,
    list_sort(list({{'id': person_id, 'name': name}}) FILTER (WHERE role = 'director')) AS directors
  FROM k GROUP BY film_work_id
)
SELECT f.id,
  coalesce(a.actors, []::{REFS_TYPE}) AS actors,
  coalesce(a.writers, []::{REFS_TYPE}) AS writers,
  coalesce(a.directors, []::{REFS_TYPE}) AS directors
FROM film_work f LEFT JOIN agg a ON a.film_work_id = f.id
"""


FILM_PEOPLE_BY_ROLE_SQL = _people_sql(True)

FILM_PEOPLE_BY_ID_SQL = _people_sql(False)

FILM_NAMES_BY_ROLE_SQL = f"""
SELECT id, list_transform(actors, lambda x: x.name) AS actors_names,
  list_transform(writers, lambda x: x.name) AS writers_names,
  list_transform(directors, lambda x: x.name) AS directors_names
FROM ({FILM_PEOPLE_BY_ROLE_SQL})
"""

FILM_GENRES_SQL = f"""
SELECT f.id, coalesce(
  (SELECT list_sort(list(DISTINCT {{'id': g.id, 'name': g.name}}))
   FROM genre_film_work gfw JOIN genre g ON g.id = gfw.genre_id
   WHERE gfw.film_work_id = f.id AND g.name IS NOT NULL),
  []::{REFS_TYPE}) AS genre
FROM film_work f
"""

PERSON_NAMES_SQL = f"""
SELECT id, trim(first_name || ' ' || last_name, {TRIM_CHARS_SQL}) AS full_name,
       concat(last_name, first_name) AS label
FROM person
"""

GENRE_DOCUMENTS_SQL = "SELECT DISTINCT id, name FROM genre"

PERSON_DOCUMENTS_SQL = "SELECT DISTINCT id, concat(last_name, first_name) AS name FROM person"

TIMESTAMP_TEXT_SQL = f"""
SELECT id, {_text('created')} AS created_text, {_text('modified')} AS modified_text FROM film_work
"""
