"""DuckDB SQL stating what the jobs about persons return."""

from docfold.plans.documents_sql import PERSON_NAMES_SQL as _PERSON_NAMES


def _films(role: str) -> str:
    return f"""coalesce(list_sort(list(DISTINCT l.film_work_id) FILTER (l.role = '{role}' AND f.id IS NOT NULL)), []) AS {role}_films"""


PERSON_FILMOGRAPHIES_SQL = f"""
SELECT p.id, any_value(p.full_name) AS name, {_films("actor")}, {_films("writer")}, {_films("director")}
FROM ({_PERSON_NAMES}) p LEFT JOIN person_film_work l ON l.person_id = p.id LEFT JOIN film_work f ON f.id = l.film_work_id
GROUP BY p.id
"""
