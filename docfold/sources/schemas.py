"""Declared schemas of every table the jobs read or write.

Reading with a declared schema (never inference) keeps plans stable and lets
Parquet prune columns and push filters into the scan.
"""

from pyspark.sql import types as T

TS = T.TimestampNTZType()
S = T.StringType()

REF = T.StructType([T.StructField("id", S), T.StructField("name", S)])
REF_ARRAY = T.ArrayType(REF)
NAME_ARRAY = T.ArrayType(S)

FILM = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("title", S),
        T.StructField("description", S),
        T.StructField("rating", T.DoubleType()),
        T.StructField("type", S),
        T.StructField("created", TS),
        T.StructField("modified", TS),
    ]
)

PERSON = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("first_name", S),
        T.StructField("last_name", S),
        T.StructField("created", TS),
        T.StructField("modified", TS),
    ]
)

GENRE = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("name", S),
        T.StructField("description", S),
        T.StructField("created", TS),
        T.StructField("modified", TS),
    ]
)

PERSON_FILM = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("film_work_id", S),
        T.StructField("person_id", S),
        T.StructField("role", S),
        T.StructField("created", TS),
    ]
)

GENRE_FILM = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("film_work_id", S),
        T.StructField("genre_id", S),
        T.StructField("created", TS),
    ]
)

# The film document in index form: timestamps are text, arrays never null.
INDEX_DOCUMENT = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("title", S),
        T.StructField("description", S),
        T.StructField("rating", T.DoubleType()),
        T.StructField("type", S),
        T.StructField("created", S),
        T.StructField("modified", S),
        T.StructField("genre", REF_ARRAY),
        T.StructField("actors_names", NAME_ARRAY),
        T.StructField("actors", REF_ARRAY),
        T.StructField("writers_names", NAME_ARRAY),
        T.StructField("writers", REF_ARRAY),
        T.StructField("directors", REF_ARRAY),
        T.StructField("directors_names", NAME_ARRAY),
    ]
)

SEARCH_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("scan_id", T.LongType()),
        T.StructField("from_offset", T.IntegerType()),
        T.StructField("page_size", T.IntegerType()),
        T.StructField("fetched_at", TS),
        T.StructField("body", S),
    ]
)

BULK_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("sent_at", TS),
        T.StructField("index_name", S),
        T.StructField("body", S),
    ]
)

SYNC_STATE = T.StructType(
    [
        T.StructField("state_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("saved_at", TS),
        T.StructField("last_work_time", S),
        T.StructField("loading", T.BooleanType()),
    ]
)

# Table name -> declared schema, for the tables a catalog folder holds.
TABLES = {
    "film_work": FILM,
    "person": PERSON,
    "genre": GENRE,
    "person_film_work": PERSON_FILM,
    "genre_film_work": GENRE_FILM,
    "film_index": INDEX_DOCUMENT,
    "search_pages": SEARCH_PAGES,
    "bulk_responses": BULK_RESPONSES,
    "sync_state": SYNC_STATE,
}
