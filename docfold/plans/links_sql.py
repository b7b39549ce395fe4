"""DuckDB SQL stating what the jobs over dated copies of the links return."""

from docfold.plans.documents_sql import FILM_INDEX_DOCUMENTS_SQL

LINK_DELTA_SYNC_SQL = FILM_INDEX_DOCUMENTS_SQL

LINK_HISTORY_SQL = """
WITH before AS (
    SELECT 'credit' AS kind, film_work_id, person_id AS target_id, role, min(created) FILTER (created <= TIMESTAMP '2021-06-01') AS born
    FROM person_film_work_before GROUP BY ALL
    UNION ALL SELECT 'genre', film_work_id, genre_id, NULL, min(created) FILTER (created <= TIMESTAMP '2021-06-01')
    FROM genre_film_work_before GROUP BY ALL
),
now AS (
    SELECT 'credit' AS kind, film_work_id, person_id AS target_id, role,
        min(created) FILTER (created > TIMESTAMP '2021-06-01' AND created <= TIMESTAMP '2021-07-01') AS born
    FROM person_film_work GROUP BY ALL
    UNION ALL SELECT 'genre', film_work_id, genre_id, NULL,
        min(created) FILTER (created > TIMESTAMP '2021-06-01' AND created <= TIMESTAMP '2021-07-01')
    FROM genre_film_work GROUP BY ALL
)
SELECT coalesce(b.kind, n.kind) AS kind, coalesce(b.film_work_id, n.film_work_id) AS film_work_id,
    coalesce(b.target_id, n.target_id) AS target_id, coalesce(b.role, n.role) AS role,
    CASE WHEN b.kind IS NOT NULL THEN coalesce(b.born, TIMESTAMP '2021-06-01') ELSE coalesce(n.born, TIMESTAMP '2021-07-01') END AS valid_from,
    CASE WHEN n.kind IS NULL THEN TIMESTAMP '2021-07-01' END AS valid_to
FROM before b FULL JOIN now n
ON b.kind = n.kind AND b.film_work_id = n.film_work_id AND b.target_id = n.target_id AND coalesce(b.role, chr(1)) = coalesce(n.role, chr(1))
"""
