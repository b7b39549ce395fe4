"""Hand-worked edge cases: no links, one credit, namesakes, null name parts, unknown roles,
dangling and repeated links, and a row exactly on the mark."""

import pytest

from docfold.plans import changes, documents, index, quality
from tests.golden import MARK, write_catalog


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return write_catalog(str(tmp_path_factory.mktemp("golden")))


def refs(pairs):
    return [tuple(p) for p in pairs]


def test_documents(spark, root):
    rows = {r["id"]: r for r in documents.film_documents(spark, root).collect()}
    assert set(rows) == {"f1", "f2", "f3", "f4"}
    f1, f2, f3, f4 = rows["f1"], rows["f2"], rows["f3"], rows["f4"]
    assert refs(f1.actors) == [("p1", "Ann Lee"), ("p2", "Bob Ray")]
    assert refs(f1.writers) == [("p5", "Ия Ли")]
    assert refs(f1.directors) == [("p2", "Bob Ray")]
    assert refs(f1.genre) == [("g1", "Drama"), ("g2", "Comedy")]
    assert f1.actors_names == ["Ann Lee", "Bob Ray"] and f1.writers_names == ["Ия Ли"]
    assert f2.actors == [] and refs(f2.writers) == [("p2", "Bob Ray")] and refs(f2.genre) == [("g1", "Drama")]
    assert f3.genre == [] and f3.actors == [] and f3.writers == [] and f3.directors == []
    assert f3.description is None and f3.rating is None
    assert refs(f4.actors) == [("p1", "Ann Lee")]
    assert f4.writers == [] and f4.directors == [] and refs(f4.genre) == [("g2", "Comedy")]


def test_wide_rows_and_fold(spark, root):
    wide = documents.film_wide_rows(spark, root)
    counts = {r["id"]: r["count"] for r in wide.groupBy("id").count().collect()}
    assert counts == {"f1": 8, "f2": 1, "f3": 1, "f4": 15}
    folded = sorted(documents.fold_wide_rows(spark, root).collect())
    assert folded == sorted(documents.film_documents(spark, root).collect())


def test_people_by_id_keeps_namesakes(spark, root):
    rows = {r["id"]: r for r in documents.film_people_by_id(spark, root).collect()}
    assert refs(rows["f4"].actors) == [("p1", "Ann Lee"), ("p3", "Ann Lee")]


def test_person_name_forms(spark, root):
    rows = {r["id"]: (r["full_name"], r["label"]) for r in documents.person_names(spark, root).collect()}
    assert rows["p1"] == ("Ann Lee", "LeeAnn")
    assert rows["p4"] == (None, "Cy")
    assert rows["p5"] == ("Ия Ли", "Ли  Ия")
    assert rows["p6"] == (None, "")


def test_change_sets(spark, root):
    affected = {r["id"]: (r.direct, r.via_person, r.via_genre) for r in changes.affected_films(spark, root, MARK).collect()}
    assert affected == {"f3": (True, False, False), "f1": (False, True, False), "f4": (False, False, True)}
    assert [r.id for r in changes.changed_films(spark, root, MARK).collect()] == ["f3"]
    fanout = {(r.kind, r.id): r.films for r in changes.change_fanout(spark, root, MARK).collect()}
    assert fanout == {("person", "p5"): 1, ("person", "p6"): 0, ("genre", "g3"): 1}
    marks = {r.source: r.high_water for r in changes.high_water_marks(spark, root, MARK).collect()}
    assert marks["film_work"] > MARK and marks["genre"] > MARK


def test_stale_and_unindexed(spark, root):
    assert [r.id for r in index.stale_ids(spark, root).collect()] == ["f9"]
    assert [r.id for r in index.unindexed_films(spark, root).collect()] == ["f3"]


def test_quality_reports(spark, root):
    assert {r.id for r in quality.films_without_credits(spark, root).collect()} == {"f3"}
    assert {r.id for r in quality.films_without_genres(spark, root).collect()} == {"f3"}
    collapses = quality.namesake_collapses(spark, root).collect()
    assert [(r.film_work_id, r.role, r.name, r.person_ids, r.kept_id) for r in collapses] == [
        ("f4", "actor", "Ann Lee", ["p1", "p3"], "p1")
    ]
    assert {r.role: r.links for r in quality.unknown_roles(spark, root).collect()} == {"producer": 1}
    dangling = {(r.link_table, r.link_id): (r.missing_film, r.missing_target) for r in quality.dangling_links(spark, root).collect()}
    assert dangling == {("person_film_work", "c10"): (False, True)}
    dups = [(r.link_table, r.film_work_id, r.target_id, r.copies) for r in quality.duplicate_links(spark, root).collect()]
    assert dups == [("genre_film_work", "f4", "g2", 2)]


def test_resend_actions(spark, root):
    import json

    from docfold.catalog import Catalog
    from docfold.plans.sync import resend_actions

    pending = spark.createDataFrame([("m", "f2"), ("m", "f8"), ("g", "g1"), ("g", "g7")], "index string, id string")
    rows = {(r["index"], r.id): r for r in resend_actions(Catalog.read(spark, root), pending, {"m": "film", "g": "genre"}).collect()}
    assert set(rows) == {("m", "f2"), ("m", "f8"), ("g", "g1"), ("g", "g7")}
    assert rows[("m", "f2")].op == "index" and json.loads(rows[("m", "f2")].source)["writers_names"] == ["Bob Ray"]
    assert rows[("m", "f8")].op == "delete" and rows[("m", "f8")].source is None
    assert json.loads(rows[("g", "g1")].source) == {"id": "g1", "name": "Drama"}
    assert json.loads(rows[("g", "g7")].action) == {"delete": {"_index": "g", "_id": "g7"}}
