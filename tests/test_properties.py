"""Random catalogs: both document plans equal a brute-force fold, whatever the partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from docfold.catalog import Catalog
from docfold.operators import documents as docs
from docfold.sources.schemas import FILM, GENRE, GENRE_FILM, PERSON, PERSON_FILM

T0 = dt.datetime(2021, 1, 1)
NAMES = st.sampled_from(["Ann", "ann", " Ann", "Ann　", "Lee", "Ли", "", " ", None])
ROLES = st.sampled_from(["actor", "writer", "director", "Actor", "actor ", "producer", "", None])
FILMS = [f"f{i}" for i in range(4)]
PEOPLE = [f"p{i}" for i in range(6)]
GENRES = [f"g{i}" for i in range(3)]


@st.composite
def catalogs(draw):
    persons = [(p, draw(NAMES), draw(NAMES), T0, T0) for p in PEOPLE if draw(st.booleans())]
    genres = [(g, draw(st.sampled_from(["Drama", "Drama ", None])), None, T0, T0) for g in GENRES if draw(st.booleans())]
    credits = [
        (f"c{i}", draw(st.sampled_from(FILMS + ["gone"])), draw(st.sampled_from(PEOPLE + ["p9"])), draw(ROLES), T0)
        for i in range(draw(st.integers(0, 12)))
    ]
    links = [
        (f"l{i}", draw(st.sampled_from(FILMS + ["gone"])), draw(st.sampled_from(GENRES + ["g9"])), T0)
        for i in range(draw(st.integers(0, 6)))
    ]
    return persons, genres, credits, links


def brute_force(persons, genres, credits, links):
    """The document rules written out row by row."""
    people = {p[0]: p for p in persons}
    genre_names = {g[0]: g[1] for g in genres}
    out = {}
    for film in FILMS:
        doc = {}
        for role in ("actor", "writer", "director"):
            by_name = {}
            for _, f, pid, r, _ in credits:
                if f != film or r != role or pid not in people:
                    continue
                first, last = people[pid][1], people[pid][2]
                if first is None or last is None:
                    continue
                name = (first + " " + last).strip()
                by_name[name] = min(by_name.get(name, pid), pid)
            doc[role] = sorted((pid, name) for name, pid in by_name.items())
        doc["genre"] = sorted({(g, genre_names[g]) for _, f, g, _ in links
                               if f == film and g in genre_names and genre_names[g] is not None})
        out[film] = doc
    return out


def from_spark(df):
    return {
        r.id: {"actor": [tuple(x) for x in r.actors], "writer": [tuple(x) for x in r.writers],
               "director": [tuple(x) for x in r.directors], "genre": [tuple(x) for x in r.genre]}
        for r in df.collect()
    }


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(catalogs(), st.integers(1, 5))
def test_documents_match_brute_force(spark, data, partitions):
    persons, genres, credits, links = data
    films = [(f, f"Film {f}", None, None, "movie", T0, T0) for f in FILMS]
    catalog = Catalog(
        film=spark.createDataFrame(films, FILM).repartition(partitions),
        person=spark.createDataFrame(persons, PERSON),
        genre=spark.createDataFrame(genres, GENRE),
        person_film=spark.createDataFrame(credits, PERSON_FILM).repartition(partitions),
        genre_film=spark.createDataFrame(links, GENRE_FILM),
    )
    expected = brute_force(persons, genres, credits, links)
    assert from_spark(docs.build_documents(catalog)) == expected
    assert from_spark(docs.fold_wide(docs.wide_rows(catalog))) == expected
    names = docs.build_documents(catalog).collect()
    assert all(r.actors_names == [a.name for a in r.actors] for r in names)
