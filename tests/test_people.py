"""Similar names against comparing every two of them, and writes of overlapping runs in any order."""

import itertools
import os
import random
import unicodedata

from docfold.operators.similar_names import letter_runs, similar_names
from docfold.operators.versions import live_documents, newest_writes, versioned_writes
from docfold.plans.people import likely_doubles
from docfold.catalog import Catalog
from tests.golden import NEW, OLD, write_catalog


def plainly(names, least):
    def runs(name):
        text = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn").casefold()
        return {f"  {w} "[i : i + 3] for w in text.split() for i in range(len(w) + 1)}

    sets = {n: runs(n) for n in names if n is not None}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and (share := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= least:
            yield a, b, share


def test_letter_runs():
    assert letter_runs("Élan") == ["  e", " el", "an ", "ela", "lan"]
    assert letter_runs("  ") == []


def test_no_similar_pair_is_missed(spark):
    made = random.Random(4)
    stems = ["Anna", "Anne", "Ánna", "ANNA", "Müller", "Mueller", "Muller", "Straße", "STRASSE", "Lee", "Li", "van der Berg", "Berg van der", "Ω", "İlker"]
    names = {" ".join(made.sample(stems, made.randrange(1, 4))) + made.choice(["", "", "s", " "]) for _ in range(250)} | {"", " ", "x" * 3000, "x" * 3000 + "y"}
    table = spark.createDataFrame([(n,) for n in [*names, "Anna", None]], "name string")
    for least in (0.6, 1.0, 0.35):
        found = [tuple(r) for r in similar_names(table, least).collect()]
        assert sorted(found) == sorted(plainly(names, least))


def test_names_with_their_runs_stay_in_their_tasks(spark, scratch):
    spark.createDataFrame([("Anna Lee",), ("Ann Lee",)], "name string").write.parquet(f"{scratch}/names")
    assert "Broadcast" not in similar_names(spark.read.parquet(f"{scratch}/names"))._jdf.queryExecution().executedPlan().toString()


def test_films_of_similar_names(spark, scratch):
    people = [(f"q{i}", first, last, OLD, OLD) for i, (first, last) in enumerate([("Ann", "Lee"), ("Anna", "Lee"), ("Ann", "Lee")])]
    catalog = Catalog.read(spark, write_catalog(os.path.join(scratch, "cat")))
    links = [("a", "f1", "q0", None, OLD), ("b", "f1", "q2", "actor", OLD), ("c", "f2", "q2", "x", OLD), ("d", "none", "q1", "actor", OLD)]
    catalog = Catalog(catalog.film, spark.createDataFrame(people, catalog.person.schema), catalog.genre, spark.createDataFrame(links, catalog.person_film.schema), catalog.genre_film)
    assert [(r.name, r.other_name, r.films, r.other_films) for r in likely_doubles(catalog, 0.5).collect()] == [("Ann Lee", "Anna Lee", 2, 0)]


def test_the_newest_version_wins_in_any_order(spark):
    documents = lambda rows: spark.createDataFrame(rows, "id string, title string")
    older = versioned_writes(documents([("a", "old"), ("b", "old"), ("c", None)]), OLD)
    newer = versioned_writes(documents([("a", "new")]), NEW, documents([("b", "")]))
    oldest = versioned_writes(documents([("b", "oldest"), ("d", "oldest")]), OLD.replace(year=2000))
    for writes in itertools.permutations([older, newer, oldest, older]):
        state = writes[0]
        for later in writes[1:]:
            state = newest_writes(state, later)
        assert sorted(map(tuple, live_documents(state).collect())) == [("a", "new", NEW), ("c", None, OLD), ("d", "oldest", OLD.replace(year=2000))]
