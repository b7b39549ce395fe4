"""DuckDB SQL stating what is left when an older sync run writes after a newer one."""

from docfold.plans.changes_sql import SYNC_DELTA_SQL
from docfold.plans.documents_sql import FILM_WIDE_ROWS_SQL, index_documents_sql

_BEFORE = FILM_WIDE_ROWS_SQL.replace("_film_work ", "_film_work_before ")

CONCURRENT_SYNC_SQL = f"""
WITH newer AS ({SYNC_DELTA_SQL})
SELECT *, TIMESTAMP '2021-07-01' AS version FROM newer
UNION ALL
SELECT *, TIMESTAMP '2021-06-01' FROM ({index_documents_sql(_BEFORE)}) WHERE id NOT IN (SELECT id FROM newer)
"""
