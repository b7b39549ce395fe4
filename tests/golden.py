"""A small catalog of edge cases, written as single Parquet files like the given tables.

Films f1-f4, persons p1-p6 and genres g1-g3 are made up for the tests. The
mark is 2021-02-01 00:00:00; OLD is a day before it and NEW a day after.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

MARK = dt.datetime(2021, 2, 1)
OLD = MARK - dt.timedelta(days=1)
NEW = MARK + dt.timedelta(days=1)

TS = pa.timestamp("us")
S = pa.string()

SCHEMAS = {
    "film_work": pa.schema([("id", S), ("title", S), ("description", S), ("rating", pa.float64()),
                            ("type", S), ("created", TS), ("modified", TS)]),
    "person": pa.schema([("id", S), ("first_name", S), ("last_name", S), ("created", TS), ("modified", TS)]),
    "genre": pa.schema([("id", S), ("name", S), ("description", S), ("created", TS), ("modified", TS)]),
    "person_film_work": pa.schema([("id", S), ("film_work_id", S), ("person_id", S), ("role", S), ("created", TS)]),
    "genre_film_work": pa.schema([("id", S), ("film_work_id", S), ("genre_id", S), ("created", TS)]),
    "film_index": pa.schema([("id", S), ("title", S), ("description", S), ("rating", pa.float64()), ("type", S),
                             ("created", S), ("modified", S),
                             ("genre", pa.list_(pa.struct([("id", S), ("name", S)]))),
                             ("actors_names", pa.list_(S)), ("actors", pa.list_(pa.struct([("id", S), ("name", S)]))),
                             ("writers_names", pa.list_(S)), ("writers", pa.list_(pa.struct([("id", S), ("name", S)]))),
                             ("directors", pa.list_(pa.struct([("id", S), ("name", S)]))),
                             ("directors_names", pa.list_(S))]),
    "bulk_responses": pa.schema([("response_id", pa.int64()), ("sent_at", TS), ("index_name", S), ("body", S)]),
}


def _film(fid, modified, description="about", rating=7.5):
    return {"id": fid, "title": f"Film {fid}", "description": description, "rating": rating,
            "type": "movie", "created": OLD - dt.timedelta(days=30), "modified": modified}


def _credit(n, film, person, role):
    return {"id": f"c{n}", "film_work_id": film, "person_id": person, "role": role, "created": OLD}


def _stored(fid):
    return {"id": fid, "title": "old title", "description": None, "rating": None, "type": "movie",
            "created": "2020-12-01 00:00:00", "modified": "None", "genre": [], "actors_names": [],
            "actors": [], "writers_names": [], "writers": [], "directors": [], "directors_names": []}


# A bulk response with two rejected items; the 404 delete carries no error.
BULK_BODY = (
    '{"errors": true, "items": ['
    '{"index": {"_index": "m", "_id": "f1", "status": 201}},'
    '{"index": {"_index": "m", "_id": "f2", "status": 400, "error": {"type": "mapper_parsing_exception", "reason": "bad"}}},'
    '{"delete": {"_index": "m", "_id": "f9", "status": 404}},'
    '{"delete": {"_index": "m", "_id": "f8", "status": 429, "error": {"type": "rejected", "reason": "busy"}}}]}'
)

ROWS = {
    "film_work": [_film("f1", OLD), _film("f2", MARK), _film("f3", NEW, description=None, rating=None), _film("f4", OLD)],
    "person": [
        {"id": "p1", "first_name": "Ann", "last_name": "Lee", "created": OLD, "modified": OLD},
        {"id": "p2", "first_name": "Bob", "last_name": "Ray", "created": OLD, "modified": OLD},
        {"id": "p3", "first_name": "Ann", "last_name": "Lee", "created": OLD, "modified": OLD},
        {"id": "p4", "first_name": "Cy", "last_name": None, "created": OLD, "modified": OLD},
        {"id": "p5", "first_name": " Ия", "last_name": "Ли ", "created": OLD, "modified": NEW},
        {"id": "p6", "first_name": None, "last_name": None, "created": OLD, "modified": NEW},
    ],
    "genre": [
        {"id": "g1", "name": "Drama", "description": None, "created": OLD, "modified": OLD},
        {"id": "g2", "name": "Comedy", "description": None, "created": OLD, "modified": OLD},
        {"id": "g3", "name": None, "description": None, "created": OLD, "modified": NEW},
    ],
    "person_film_work": [
        _credit(1, "f1", "p1", "actor"), _credit(2, "f1", "p2", "actor"), _credit(3, "f1", "p2", "director"),
        _credit(4, "f1", "p5", "writer"), _credit(5, "f2", "p2", "writer"), _credit(6, "f4", "p1", "actor"),
        _credit(7, "f4", "p3", "actor"), _credit(8, "f4", "p4", "writer"), _credit(9, "f4", "p2", "producer"),
        _credit(10, "f4", "p9", "director"),
    ],
    "genre_film_work": [
        {"id": "l1", "film_work_id": "f1", "genre_id": "g1", "created": OLD},
        {"id": "l2", "film_work_id": "f1", "genre_id": "g2", "created": OLD},
        {"id": "l3", "film_work_id": "f2", "genre_id": "g1", "created": OLD},
        {"id": "l4", "film_work_id": "f4", "genre_id": "g2", "created": OLD},
        {"id": "l5", "film_work_id": "f4", "genre_id": "g2", "created": OLD},
        {"id": "l6", "film_work_id": "f4", "genre_id": "g3", "created": OLD},
    ],
    "film_index": [_stored("f1"), _stored("f2"), _stored("f4"), _stored("f9")],
    "bulk_responses": [
        {"response_id": 1, "sent_at": NEW, "index_name": "m", "body": BULK_BODY},
        {"response_id": 1, "sent_at": NEW, "index_name": "m", "body": BULK_BODY},
        {"response_id": 2, "sent_at": NEW, "index_name": "m", "body": '{"error": {"type": "x"}, "status": 413}'},
        {"response_id": 3, "sent_at": NEW, "index_name": "m", "body": '{"took": 3, "items": [{"ind'},
    ],
}


def write_catalog(root: str, rows: dict | None = None) -> str:
    """Write the tables of ``rows`` (default: the edge cases) under ``root`` as ``<name>.parquet``."""
    os.makedirs(root, exist_ok=True)
    for name, table_rows in (rows or ROWS).items():
        pq.write_table(pa.Table.from_pylist(table_rows, schema=SCHEMAS[name]), os.path.join(root, f"{name}.parquet"))
    return root
