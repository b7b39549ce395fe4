"""DuckDB SQL stating what the streaming jobs end with once every row has arrived."""

from docfold.plans.changes_sql import CHANGED_FILMS_SQL
from docfold.plans.documents_sql import FILM_INDEX_DOCUMENTS_SQL
from docfold.plans.responses_sql import BULK_ERRORS_SQL
from docfold.plans.sync_sql import FILM_INDEX_REBUILD_SQL, upserted

STREAMING_CHANGED_FILMS_SQL = CHANGED_FILMS_SQL

STREAMING_BULK_ERRORS_SQL = BULK_ERRORS_SQL

STREAMING_SYNC_SQL = FILM_INDEX_REBUILD_SQL

STREAMING_NAME_SYNC_SQL = upserted(f"""
SELECT * FROM ({FILM_INDEX_DOCUMENTS_SQL}) d
WHERE d.id IN (SELECT l.film_work_id FROM person_film_work l JOIN person p ON p.id = l.person_id)
   OR d.id IN (SELECT l.film_work_id FROM genre_film_work l JOIN genre g ON g.id = l.genre_id)
""")
