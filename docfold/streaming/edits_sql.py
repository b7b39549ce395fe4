"""DuckDB SQL stating what the streams that follow each film's edits end with."""

from docfold.plans.responses_sql import BULK_ITEMS

_MARK = "TIMESTAMP '2021-06-01 00:00:00'"

_EDITS = """
    SELECT id, modified AS changed FROM film_work
    UNION SELECT l.film_work_id, p.modified FROM person_film_work l JOIN person p ON p.id = l.person_id
    UNION SELECT l.film_work_id, g.modified FROM genre_film_work l JOIN genre g ON g.id = l.genre_id
"""

QUIET_SYNC_SQL = f"""
WITH changes AS (
    SELECT * FROM ({_EDITS}
        UNION SELECT film_work_id, created FROM person_film_work
        UNION SELECT film_work_id, created FROM genre_film_work)
    WHERE changed > {_MARK} AND id IN (SELECT id FROM film_work)
),
starts AS (
    SELECT id, changed, coalesce(changed > lag(changed) OVER (PARTITION BY id ORDER BY changed) + INTERVAL 10 MINUTE, true)::int AS first FROM changes
),
bursts AS (SELECT id, changed, sum(first) OVER (PARTITION BY id ORDER BY changed) AS burst FROM starts)
SELECT id, min(changed) AS first_change, max(changed) AS last_change, count(*) AS changes FROM bursts GROUP BY id, burst
"""

LATE_DELIVERIES_SQL = f"""{BULK_ITEMS},
edits AS (SELECT * FROM ({_EDITS}) WHERE changed > {_MARK} AND id IN (SELECT id FROM film_work)),
writes AS (SELECT id, sent_at FROM items WHERE "index" = 'movies' AND action <> 'delete' AND NOT rejected)
SELECT id, changed AS edited_at FROM edits e
WHERE changed + INTERVAL 1 DAY <= (SELECT max(sent_at) FROM bulk_responses)
    AND NOT EXISTS (SELECT 1 FROM writes w WHERE w.id = e.id AND w.sent_at > e.changed AND w.sent_at <= e.changed + INTERVAL 1 DAY)
"""
