"""DuckDB SQL stating what the catalog quality reports return."""

from docfold.plans.documents_sql import TRIM_CHARS_SQL

_COUNTS = """(pfw.role IN ('actor', 'writer', 'director') AND EXISTS (
  SELECT 1 FROM person p WHERE p.id = pfw.person_id AND p.first_name IS NOT NULL AND p.last_name IS NOT NULL))"""

FILMS_WITHOUT_CREDITS_SQL = f"""
SELECT f.id, (SELECT count(*) FROM person_film_work pfw WHERE pfw.film_work_id = f.id) AS credit_links
FROM film_work f
WHERE NOT EXISTS (SELECT 1 FROM person_film_work pfw WHERE pfw.film_work_id = f.id AND {_COUNTS})
"""

FILMS_WITHOUT_GENRES_SQL = """
SELECT f.id, (SELECT count(*) FROM genre_film_work gfw WHERE gfw.film_work_id = f.id) AS genre_links
FROM film_work f
WHERE NOT EXISTS (SELECT 1 FROM genre_film_work gfw JOIN genre g ON g.id = gfw.genre_id
                  WHERE gfw.film_work_id = f.id AND g.name IS NOT NULL)
"""

NAMESAKE_COLLAPSES_SQL = f"""
SELECT film_work_id, role, name, person_ids, person_ids[1] AS kept_id FROM (
  SELECT pfw.film_work_id, pfw.role, trim(p.first_name || ' ' || p.last_name, {TRIM_CHARS_SQL}) AS name,
         list_sort(list(DISTINCT p.id)) AS person_ids
  FROM person_film_work pfw JOIN person p ON p.id = pfw.person_id
  WHERE pfw.role IN ('actor', 'writer', 'director') AND p.first_name IS NOT NULL AND p.last_name IS NOT NULL
    AND EXISTS (SELECT 1 FROM film_work f WHERE f.id = pfw.film_work_id)
  GROUP BY 1, 2, 3
) WHERE len(person_ids) >= 2
"""

UNKNOWN_ROLES_SQL = """
SELECT role, count(*) AS links FROM person_film_work
WHERE role IS NULL OR role NOT IN ('actor', 'writer', 'director')
GROUP BY role
"""

DANGLING_LINKS_SQL = """
SELECT * FROM (
  SELECT 'person_film_work' AS link_table, l.id AS link_id, l.film_work_id, l.person_id AS target_id,
    NOT EXISTS (SELECT 1 FROM film_work f WHERE f.id = l.film_work_id) AS missing_film,
    NOT EXISTS (SELECT 1 FROM person p WHERE p.id = l.person_id) AS missing_target
  FROM person_film_work l
  UNION ALL
  SELECT 'genre_film_work', l.id, l.film_work_id, l.genre_id,
    NOT EXISTS (SELECT 1 FROM film_work f WHERE f.id = l.film_work_id),
    NOT EXISTS (SELECT 1 FROM genre g WHERE g.id = l.genre_id)
  FROM genre_film_work l
) WHERE missing_film OR missing_target
"""

DUPLICATE_LINKS_SQL = """
SELECT 'person_film_work' AS link_table, film_work_id, person_id AS target_id, role, count(*) AS copies
FROM person_film_work GROUP BY film_work_id, person_id, role HAVING count(*) >= 2
UNION ALL
SELECT 'genre_film_work', film_work_id, genre_id, CAST(NULL AS VARCHAR), count(*)
FROM genre_film_work GROUP BY film_work_id, genre_id HAVING count(*) >= 2
"""
