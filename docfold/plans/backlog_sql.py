"""DuckDB SQL stating how a backlog of edits is cut into runs."""

from docfold.plans.changes_sql import MARK_SQL, SYNC_DELTA_SQL

CATCH_UP_SYNC_SQL = f"""
WITH RECURSIVE edits AS (
    SELECT id, modified FROM film_work
    UNION ALL SELECT l.film_work_id, p.modified FROM person_film_work l JOIN person p ON p.id = l.person_id
    UNION ALL SELECT l.film_work_id, g.modified FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
),
oldest AS (SELECT id, min(modified) AS changed_at FROM edits WHERE modified > {MARK_SQL} GROUP BY id),
films AS MATERIALIZED (
    SELECT d.id, changed_at, strlen(to_json(d)) AS bytes, row_number() OVER (ORDER BY changed_at, d.id) AS n
    FROM ({SYNC_DELTA_SQL}) d JOIN oldest o ON o.id = d.id
),
cut AS (
    SELECT id, changed_at, bytes, n, 1::BIGINT AS run, bytes AS held FROM films WHERE n = 1
    UNION ALL
    SELECT f.id, f.changed_at, f.bytes, f.n, run + (held + f.bytes > 100000)::BIGINT,
        CASE WHEN held + f.bytes > 100000 THEN f.bytes ELSE held + f.bytes END
    FROM cut c JOIN films f ON f.n = c.n + 1
)
SELECT id, changed_at, bytes, run, coalesce(
    (SELECT max(a.changed_at) FROM cut a WHERE a.run <= c.run
        AND a.changed_at < coalesce((SELECT min(b.changed_at) FROM cut b WHERE b.run > c.run), TIMESTAMP '9999-01-01')),
    {MARK_SQL}) AS mark
FROM cut c
"""
