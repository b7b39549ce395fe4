"""Jobs whose columns hold JSON text equal the documents they encode, as parsed values."""

import json
import os

import pytest

from tests.checks import duckdb_rows
from docfold.plans import changes, documents, sync
from docfold.plans.changes_sql import SYNC_DELTA_SQL
from docfold.plans.documents_sql import FILM_INDEX_DOCUMENTS_SQL, PERSON_DOCUMENTS_SQL
from docfold.plans.index_sql import STALE_IDS_SQL

FIELDS = ["id", "title", "description", "rating", "type", "created", "modified", "genre", "actors_names",
          "actors", "writers_names", "writers", "directors", "directors_names"]


def _plain(value):
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_plain(v) for v in value]
    if isinstance(value, float):
        return round(value, 9)
    return value


def _expected_docs(sql, root):
    cols, rows = duckdb_rows(sql, root)
    out = {}
    for row in rows:
        doc = {}
        for name, value in zip(cols, row):
            if name in ("genre", "actors", "writers", "directors"):
                value = [{"id": v[0], "name": v[1]} for v in value]
            elif isinstance(value, tuple):
                value = list(value)
            doc[name] = _plain(value)
        out[doc["id"]] = doc
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_film_document_json(spark, root):
    expected = _expected_docs(FILM_INDEX_DOCUMENTS_SQL, root)
    got = {r.id: _plain(json.loads(r.doc)) for r in documents.film_document_json(spark, root).collect()}
    assert got == expected
    assert all(list(json.loads(r.doc)) == FIELDS for r in documents.film_document_json(spark, root).limit(5).collect())


def test_bulk_upsert_actions(spark, root):
    expected = _expected_docs(SYNC_DELTA_SQL, root)
    rows = changes.bulk_upsert_actions(spark, root).collect()
    assert {r.id: _plain(json.loads(r.source)) for r in rows} == expected
    assert all(json.loads(r.action) == {"index": {"_index": "movie_test", "_id": r.id}} for r in rows)


def test_bulk_export_files_read_back(spark, root):
    expected = _expected_docs(FILM_INDEX_DOCUMENTS_SQL, root)
    rows = sync.bulk_export(spark, root, max_actions_per_file=100).collect()
    assert len(rows) == len(expected)
    assert {r.id: _plain(json.loads(r.source)) for r in rows} == expected
    assert all(json.loads(r.action) == {"index": {"_index": "movie_test", "_id": r.id}} for r in rows)


def test_bulk_delete_actions(spark, root):
    _, stale = duckdb_rows(STALE_IDS_SQL, root)
    rows = sync.bulk_delete_actions(spark, root).collect()
    assert sorted(r.id for r in rows) == sorted(s[0] for s in stale)
    assert all(json.loads(r.action) == {"delete": {"_index": "movie_test", "_id": r.id}} for r in rows)


def test_lookup_upsert_actions(spark, root):
    _, persons = duckdb_rows(PERSON_DOCUMENTS_SQL, root)
    rows = sync.lookup_upsert_actions(spark, root).collect()
    person_rows = {r.id: r for r in rows if r["index"] == "person"}
    assert {k: json.loads(r.source)["name"] for k, r in person_rows.items()} == dict(persons)
    genre_rows = [r for r in rows if r["index"] == "genre"]
    assert len(genre_rows) == 36
    assert all(json.loads(r.action) == {"index": {"_index": r["index"], "_id": r.id}} for r in rows)


def test_sync_bulk_files(spark, root):
    rows = sync.sync_bulk_files(spark, root, max_actions_per_file=50).collect()
    upserts = {r.id: json.loads(r.source) for r in changes.bulk_upsert_actions(spark, root).collect()}
    deletes = {r.id for r in sync.bulk_delete_actions(spark, root).collect()}
    assert {r.id: json.loads(r.source) for r in rows if r.op == "index"} == upserts
    assert {r.id for r in rows if r.op == "delete"} == deletes
    assert all(r.source is None for r in rows if r.op == "delete")
    assert len(rows) == len(upserts) + len(deletes)


def test_document_sizes(spark, root):
    sizes = {r.id: r for r in documents.document_sizes(spark, root).collect()}
    encoded = {r.id: r.doc for r in documents.film_document_json(spark, root).collect()}
    assert set(sizes) == set(encoded)
    for ident, doc in encoded.items():
        parsed = json.loads(doc)
        row = sizes[ident]
        assert row.bytes == len(doc.encode("utf-8"))
        assert (row.genres, row.actors, row.writers, row.directors) == tuple(
            len(parsed[k]) for k in ("genre", "actors", "writers", "directors")
        )
