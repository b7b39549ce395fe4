"""DuckDB SQL stating what the response and sync-state jobs return."""

# Items of readable bulk responses (copies removed), one row per item.
BULK_ITEMS = """
WITH r AS (SELECT DISTINCT response_id, sent_at, body FROM bulk_responses),
v AS (SELECT response_id, sent_at, CASE WHEN json_valid(body) THEN body END::JSON AS j FROM r),
ok AS (
  SELECT response_id, sent_at, j FROM v
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.items') = 'ARRAY'
),
pos AS (
  SELECT response_id, sent_at, unnest(range(CAST(json_array_length(j, '$.items') AS BIGINT))) AS position, j FROM ok
),
item AS (
  SELECT response_id, sent_at, position, json_extract(j, '$.items[' || position || ']') AS it FROM pos
),
kv AS (SELECT response_id, sent_at, position, unnest(json_keys(it)) AS action, it FROM item),
items AS (
  SELECT response_id, sent_at, CAST(position AS INTEGER) AS position, action,
    json_extract_string(it, '$."' || action || '"._index') AS "index",
    json_extract_string(it, '$."' || action || '"._id') AS id,
    CAST(json_extract(it, '$."' || action || '".status') AS INTEGER) AS status,
    json_extract_string(it, '$."' || action || '".error.type') AS error_type,
    json_extract_string(it, '$."' || action || '".error.reason') AS reason,
    coalesce(json_type(it, '$."' || action || '".error') NOT IN ('NULL'), false) AS rejected
  FROM kv
)
"""

BULK_ERRORS_SQL = f"""{BULK_ITEMS}
SELECT response_id, position, action, "index", id, status, error_type, reason FROM items WHERE rejected
"""

BULK_ERROR_SUMMARY_SQL = f"""{BULK_ITEMS}
SELECT "index", action, status, error_type, count(*) AS items FROM items WHERE rejected GROUP BY ALL
"""

BULK_UNREADABLE_SQL = """
WITH r AS (SELECT DISTINCT response_id, sent_at, index_name, body FROM bulk_responses),
v AS (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS j FROM r)
SELECT response_id, sent_at, index_name,
  CASE WHEN j IS NULL THEN 'invalid_json'
       WHEN json_type(j) = 'OBJECT' AND coalesce(json_type(j, '$.error') <> 'NULL', false) THEN 'request_error'
       ELSE 'no_items' END AS problem,
  TRY_CAST(json_extract(j, '$.status') AS INTEGER) AS status
FROM v
WHERE NOT coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.items') = 'ARRAY', false)
"""

PENDING_RETRIES_SQL = f"""{BULK_ITEMS}
SELECT "index", id, action, status, error_type, response_id FROM items
QUALIFY row_number() OVER (PARTITION BY "index", id ORDER BY sent_at DESC, response_id DESC, position DESC) = 1
  AND rejected
"""

_PAGES = """
WITH p AS (SELECT DISTINCT page_id, scan_id, body FROM search_pages),
v AS (SELECT page_id, scan_id, CASE WHEN json_valid(body) THEN body END::JSON AS j FROM p),
parsed AS (
  SELECT page_id, scan_id,
    coalesce(json_type(j) = 'OBJECT' AND json_type(j, '$.hits.hits') = 'ARRAY', false) AS readable, j
  FROM v
),
hits AS (
  SELECT scan_id, page_id, pos,
    json_extract_string(j, '$.hits.hits[' || pos || ']._id') AS id,
    json_extract_string(j, '$.hits.hits[' || pos || ']._source.title') AS title,
    json_extract_string(j, '$.hits.hits[' || pos || ']._source.created') AS created
  FROM (SELECT scan_id, page_id, j, unnest(range(CAST(json_array_length(j, '$.hits.hits') AS BIGINT))) AS pos
        FROM parsed WHERE readable)
)
"""

SEARCH_HITS_SQL = f"""{_PAGES}
SELECT scan_id, id, title, created FROM hits
QUALIFY row_number() OVER (PARTITION BY scan_id, id ORDER BY page_id, pos) = 1
"""

SEARCH_TOTALS_SQL = f"""{_PAGES}
SELECT s.scan_id, count(*) AS pages, count(*) FILTER (WHERE NOT s.readable) AS failed_pages,
  max(CAST(json_extract(s.j, '$.hits.total.value') AS BIGINT)) FILTER (WHERE s.readable) AS reported_total,
  coalesce(any_value(h.ids_seen), 0) AS ids_seen
FROM parsed s
LEFT JOIN (SELECT scan_id, count(DISTINCT id) AS ids_seen FROM hits GROUP BY scan_id) h ON h.scan_id = s.scan_id
GROUP BY s.scan_id
"""

_PATTERN = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:([+-])(\d{2}):(\d{2}))?$"


def _instant(col: str) -> str:
    local = (
        f"TRY_CAST(regexp_extract({col}, '{_PATTERN}', 1) || ' ' || regexp_extract({col}, '{_PATTERN}', 2) AS TIMESTAMP)"
    )
    minutes = (
        f"(TRY_CAST(regexp_extract({col}, '{_PATTERN}', 4) AS INTEGER) * 60 + "
        f"TRY_CAST(regexp_extract({col}, '{_PATTERN}', 5) AS INTEGER))"
    )
    sign = f"regexp_extract({col}, '{_PATTERN}', 3)"
    return (
        f"CASE WHEN NOT regexp_matches({col}, '{_PATTERN}') THEN NULL "
        f"WHEN {sign} = '+' THEN {local} - {minutes} * INTERVAL 1 MINUTE "
        f"WHEN {sign} = '-' THEN {local} + {minutes} * INTERVAL 1 MINUTE "
        f"ELSE {local} END"
    )


CHECKPOINT_INSTANTS_SQL = f"SELECT state_id, {_instant('last_work_time')} AS mark FROM sync_state"

LAST_COMMITTED_MARK_SQL = f"""
SELECT c.state_id, c.run_id, c.mark FROM (SELECT 1) AS one LEFT JOIN (
  SELECT state_id, run_id, mark FROM (
    SELECT state_id, run_id, saved_at, {_instant('last_work_time')} AS mark FROM sync_state WHERE loading = false
  ) WHERE mark IS NOT NULL ORDER BY saved_at DESC, state_id DESC LIMIT 1
) AS c ON true
"""

SYNC_RUN_HISTORY_SQL = f"""
SELECT run_id,
  min(saved_at) FILTER (WHERE loading = true) AS started,
  max(saved_at) FILTER (WHERE loading = false) AS finished,
  CASE WHEN max(saved_at) FILTER (WHERE loading = false) IS NULL THEN 'stopped' ELSE 'finished' END AS status,
  {_instant("arg_max(last_work_time, (saved_at, state_id)) FILTER (WHERE loading = false)")} AS mark
FROM sync_state GROUP BY run_id
"""
