"""Reports compared with rows worked out by hand. All films, pages and states are made up."""

import datetime as dt

from docfold.plans import changes, index
from docfold.sources import search_pages, sync_state
from tests.golden import MARK, NEW, OLD, ROWS, write_catalog


def test_index_drift_names_the_outdated_fields(spark, tmp_path):
    root = write_catalog(str(tmp_path))
    always = {"created", "description", "genre", "modified", "rating", "title"}
    expected = {
        "f1": always | {"actors", "actors_names", "writers", "writers_names", "directors", "directors_names"},
        "f2": always | {"writers", "writers_names"},
        "f4": always | {"actors", "actors_names"},
    }
    assert {r.id: r.fields for r in index.index_drift(spark, root).collect()} == {k: sorted(v) for k, v in expected.items()}


def test_oldest_affected_films_and_new_links(spark, tmp_path):
    credits = [
        {"id": "n1", "film_work_id": "f2", "person_id": "p1", "role": "actor", "created": NEW},
        {"id": "n2", "film_work_id": "gone", "person_id": "p1", "role": "actor", "created": NEW},
        {"id": "n3", "film_work_id": "f4", "person_id": "p1", "role": "actor", "created": MARK},
    ]
    genres = [{"id": f"n{f}", "film_work_id": f, "genre_id": "g1", "created": NEW} for f in ("f2", "f3")]
    rows = ROWS | {
        "person_film_work": ROWS["person_film_work"] + credits,
        "genre_film_work": ROWS["genre_film_work"] + genres,
    }
    root = write_catalog(str(tmp_path), rows)
    new = {r.id: (r.via_credit, r.via_genre) for r in changes.films_by_new_links(spark, root, MARK).collect()}
    assert new == {"f2": (True, True), "f3": (False, True)}
    before_all = OLD - dt.timedelta(seconds=1)
    oldest = {(r.branch, r["rank"], r.id) for r in changes.oldest_affected_films(spark, root, before_all, 3).collect()}
    assert oldest == {(b, n, f) for b in ("person", "genre") for n, f in ((1, "f1"), (2, "f4"), (3, "f2"))}


def test_search_pages(spark):
    def body(*hits):
        listed = ",".join(f'{{"_id":"{i}","_source":{{"title":"{t}","created":"2021-01-01"}}}}' for i, t in hits)
        return f'{{"hits":{{"total":{{"value":9}},"hits":[{listed}]}}}}'

    second = (2, 1, body(("b", "later copy"), ("c", "C")))
    rows = [(1, 1, body(("a", "A"), ("b", "B"))), second, second, (3, 1, '{"error":{},"status":429}'), (4, 2, '{"hits":{"to')]
    pages = spark.createDataFrame(rows, "page_id bigint, scan_id bigint, body string")
    hits = sorted((r.scan_id, r.id, r.title) for r in search_pages.search_hits(pages).collect())
    assert hits == [(1, "a", "A"), (1, "b", "B"), (1, "c", "C")]
    assert sorted(map(tuple, search_pages.search_totals(pages).collect())) == [(1, 3, 1, 9, 3), (2, 1, 1, None, 0)]


def test_sync_run_history(spark):
    at = lambda minute: dt.datetime(2021, 6, 1, 10, minute)
    rows = [
        (1, 1, at(0), True, None),
        (2, 1, at(4), False, "2021-06-01 03:00:00+03:00"),
        (3, 2, at(5), True, "2021-06-01 03:00:00+03:00"),
    ]
    state = spark.createDataFrame(rows, "state_id bigint, run_id bigint, saved_at timestamp_ntz, loading boolean, last_work_time string")
    got = sorted(map(tuple, sync_state.sync_run_history(state).collect()))
    assert got == [(1, at(0), at(4), "finished", dt.datetime(2021, 6, 1)), (2, at(5), None, "stopped", None)]
