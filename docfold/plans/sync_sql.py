"""DuckDB SQL stating what the writing jobs leave behind, for the default mark."""

from docfold.plans.changes_sql import MARK_SQL, SYNC_DELTA_SQL
from docfold.plans.documents_sql import FILM_INDEX_DOCUMENTS_SQL, FILM_WIDE_ROWS_SQL, index_documents_sql
from docfold.plans.index_sql import STALE_IDS_SQL


def upserted(delta_sql: str) -> str:
    return f"""
SELECT * FROM film_index i WHERE i.id NOT IN (SELECT id FROM ({delta_sql}))
UNION ALL
SELECT * FROM ({delta_sql})
"""


FILM_INDEX_REBUILD_SQL = upserted(FILM_INDEX_DOCUMENTS_SQL)

INCREMENTAL_SYNC_SQL = upserted(SYNC_DELTA_SQL)

INDEX_UPSERT_SQL = upserted(
    index_documents_sql(
        f"SELECT * FROM ({FILM_WIDE_ROWS_SQL}) w WHERE w.id IN "
        f"(SELECT id FROM film_work WHERE modified > {MARK_SQL})"
    )
)

RECONCILE_DELETES_SQL = f"SELECT * FROM film_index WHERE id NOT IN ({STALE_IDS_SQL})"

LOOKUP_INDEX_REFRESH_SQL = """
SELECT DISTINCT 'genre' AS "index", id, name FROM genre
UNION ALL
SELECT DISTINCT 'person' AS "index", id, concat(last_name, first_name) AS name FROM person
"""
