"""DuckDB SQL stating what the delivery reports return."""

from docfold.plans.changes_sql import AFFECTED_FILMS_SQL
from docfold.plans.responses_sql import BULK_ITEMS

UNDELIVERED_FILMS_SQL = f"""{BULK_ITEMS},
edits AS (
    SELECT id, modified FROM film_work
    UNION ALL SELECT l.film_work_id, p.modified FROM person_film_work l JOIN person p ON p.id = l.person_id
    UNION ALL SELECT l.film_work_id, g.modified FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
),
changed AS (SELECT id, max(modified) AS changed_at FROM edits WHERE id IN (SELECT id FROM ({AFFECTED_FILMS_SQL})) GROUP BY id),
written AS (SELECT id, max(sent_at) AS written_at FROM items WHERE "index" = 'movies' AND action <> 'delete' AND NOT rejected GROUP BY id)
SELECT c.id, changed_at, written_at FROM changed c LEFT JOIN written w ON w.id = c.id
WHERE written_at IS NULL OR written_at <= changed_at
"""

REMOVED_LINKS_SQL = """
WITH lost AS (
    SELECT film_work_id AS id, true AS credit FROM person_film_work_before b WHERE NOT EXISTS (
        SELECT 1 FROM person_film_work n WHERE n.film_work_id = b.film_work_id AND n.person_id = b.person_id
        AND n.role IS NOT DISTINCT FROM b.role)
    UNION ALL
    SELECT film_work_id, false FROM genre_film_work_before b WHERE NOT EXISTS (
        SELECT 1 FROM genre_film_work n WHERE n.film_work_id = b.film_work_id AND n.genre_id = b.genre_id)
)
SELECT id, bool_or(credit) AS via_credit, bool_or(NOT credit) AS via_genre
FROM lost WHERE id IN (SELECT id FROM film_work) GROUP BY id
"""


def _drift(index: str, current: str) -> str:
    return f"""
SELECT '{index}' AS "index", coalesce(s.id, c.id) AS id,
    CASE WHEN s.id IS NULL THEN 'missing' WHEN c.id IS NULL THEN 'gone' ELSE 'changed' END AS problem,
    s.name AS stored_name, c.name AS current_name
FROM {index}_index s FULL JOIN ({current}) c ON s.id = c.id
WHERE s.id IS NULL OR c.id IS NULL OR s.name IS DISTINCT FROM c.name
"""


LOOKUP_DRIFT_SQL = (
    _drift("genre", "SELECT DISTINCT id, name FROM genre")
    + "UNION ALL"
    + _drift("person", "SELECT DISTINCT id, concat(last_name, first_name) AS name FROM person")
)
