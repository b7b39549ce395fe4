"""Fold the film catalog into one nested search document per film.

The plan aggregates each link table per film first and joins the results to
the films, so the credits x genre-links product of a film is never formed.
Credits are pre-aggregated with ``collect_set`` (a partial, map-side
aggregation); namesakes are collapsed with higher-order array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.catalog import Catalog
from docfold.functions.json import json_object
from docfold.functions.names import full_name, person_label, trim_unicode
from docfold.functions.timestamps import timestamp_text
from docfold.sources.schemas import REF_ARRAY

# The three credit roles a document carries; role text must match exactly.
ROLES = ("actor", "writer", "director")

SCALARS = ["id", "title", "description", "rating", "type", "created", "modified"]

# The fourteen fields of a film document, in document order.
DOCUMENT_COLUMNS = SCALARS + [
    "genre",
    "actors_names",
    "actors",
    "writers_names",
    "writers",
    "directors",
    "directors_names",
]

WIDE_COLUMNS = SCALARS + ["person_id", "person_name", "role", "genre_id", "genre"]

def empty_refs() -> Column:
    """An empty array of {id, name} structs."""
    return F.array().cast(REF_ARRAY)


def person_names(person: DataFrame) -> DataFrame:
    """Both name forms of every person: ``id, full_name, label``.

    ``full_name`` is the trimmed 'first last' used in film documents (null
    when a part is null); ``label`` is 'lastfirst' used by the person index.
    """
    return person.select(
        "id",
        trim_unicode(full_name("first_name", "last_name")).alias("full_name"),
        person_label("first_name", "last_name").alias("label"),
    )


def named_credits(catalog: Catalog, roles: tuple[str, ...] = ROLES) -> DataFrame:
    """Credit links with an exact role and a person whose name parts are both set.

    Columns ``link_id, film_work_id, person_id, role, name``; the role and
    name filters reach the Parquet scans. Film existence is not checked here.
    """
    people = catalog.person.where(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
    ).select(
        F.col("id").alias("person_id"),
        trim_unicode(full_name("first_name", "last_name")).alias("name"),
    )
    links = catalog.person_film.where(F.col("role").isin(list(roles))).select(
        F.col("id").alias("link_id"), "film_work_id", "person_id", "role"
    )
    return links.join(people, "person_id").select(
        "link_id", "film_work_id", "person_id", "role", "name"
    )


def valid_credits(catalog: Catalog) -> DataFrame:
    """Credits that can appear in a document: exact role, existing film and person, usable name."""
    return named_credits(catalog).join(
        catalog.film.select(F.col("id").alias("film_work_id")), "film_work_id", "left_semi"
    ).select("link_id", "film_work_id", "person_id", "role", "name")


def people_by_role(
    credits: DataFrame,
    key: str = "film_work_id",
    dedupe: str = "name",
    roles: tuple[str, ...] = ROLES,
) -> DataFrame:
    """Per ``key``, one sorted ``{id, name}`` array per role (``actors``, ...).

    ``credits`` holds ``key, role, person_id, name`` for counting credits.
    With ``dedupe='name'`` equal names in one role collapse to the smallest
    person id; with ``dedupe='id'`` every distinct person stays. Arrays are
    sorted by id then name.
    """
    folded = credits.groupBy(key).agg(
        F.collect_set(F.struct("role", "name", "person_id")).alias("_credits")
    )
    return people_from_credit_sets(folded, dedupe, roles)


def _has_role(role: str):
    return lambda c: c["role"] == role


def people_from_credit_sets(
    folded: DataFrame, dedupe: str = "name", roles: tuple[str, ...] = ROLES
) -> DataFrame:
    """Replace the ``_credits`` set of ``{role, name, person_id}`` by one array per role.

    Other columns pass through unchanged.
    """
    if dedupe not in ("name", "id"):
        raise ValueError("dedupe must be 'name' or 'id'")
    keep = [c for c in folded.columns if c != "_credits"]
    # Per role, the credits sorted by (name, id): the first of each name run is
    # the smallest id, which is the one a name-deduplicated document keeps.
    by_name = folded.select(
        *keep,
        *[
            F.array_sort(
                F.transform(
                    F.filter("_credits", _has_role(role)),
                    lambda c: F.struct(c["name"].alias("name"), c["person_id"].alias("id")),
                )
            ).alias(f"_{role}")
            for role in roles
        ],
    )

    def collapse(role: str) -> Column:
        arr = F.col(f"_{role}")
        kept = (
            F.filter(arr, lambda x, i: (i == 0) | (F.get(arr, i - 1)["name"] != x["name"]))
            if dedupe == "name"
            else arr
        )
        return F.array_sort(
            F.transform(kept, lambda x: F.struct(x["id"].alias("id"), x["name"].alias("name")))
        ).alias(f"{role}s")

    return by_name.select(*keep, *[collapse(role) for role in roles])


def genre_refs(catalog: Catalog) -> DataFrame:
    """Per film id, the sorted distinct ``{id, name}`` of linked genres that exist with a name."""
    named = catalog.genre.where(F.col("name").isNotNull()).select(
        F.col("id").alias("genre_id"), "name"
    )
    return (
        catalog.genre_film.select("film_work_id", "genre_id")
        .join(named, "genre_id")
        .groupBy("film_work_id")
        .agg(F.array_sort(F.collect_set(F.struct(F.col("genre_id").alias("id"), "name"))).alias("genre"))
    )


def _names(refs: str) -> Column:
    return F.transform(F.col(refs), lambda p: p["name"])


def _assemble(films: DataFrame, people: DataFrame | None, genres: DataFrame | None) -> DataFrame:
    out = films
    if people is not None:
        out = out.join(people.withColumnRenamed("film_work_id", "id"), "id", "left")
    if genres is not None:
        out = out.join(genres.withColumnRenamed("film_work_id", "id"), "id", "left")
    cols = {}
    for refs in ("genre", "actors", "writers", "directors"):
        cols[refs] = F.coalesce(F.col(refs), empty_refs()) if refs in out.columns else empty_refs()
    out = out.select(*SCALARS, *[c.alias(n) for n, c in cols.items()])
    return out.select(
        *SCALARS,
        "genre",
        _names("actors").alias("actors_names"),
        "actors",
        _names("writers").alias("writers_names"),
        "writers",
        "directors",
        _names("directors").alias("directors_names"),
    )


def build_documents(catalog: Catalog, dedupe: str = "name") -> DataFrame:
    """One nested document per film, timestamps kept as timestamps."""
    catalog.open_all()
    people = people_by_role(named_credits(catalog), dedupe=dedupe)
    return _assemble(catalog.film.select(*SCALARS), people, genre_refs(catalog))


def to_index_form(docs: DataFrame) -> DataFrame:
    """Documents as the index stores them: ``created`` and ``modified`` as text."""
    return docs.select(
        *[
            timestamp_text(c).alias(c) if c in ("created", "modified") else F.col(c)
            for c in DOCUMENT_COLUMNS
        ]
    )


def document_json(index_docs: DataFrame) -> DataFrame:
    """``id, doc``: each document as one JSON object text, null scalars kept."""
    return index_docs.select("id", json_object(*DOCUMENT_COLUMNS).alias("doc"))


def wide_rows(catalog: Catalog, links_per_bucket: int = 10_000) -> DataFrame:
    """Every film joined to all its credit links and genre links, one row per pairing.

    A film has max(1, credits) x max(1, genre links) rows; persons and genres
    that do not exist leave their columns null. This is the row shape the
    load folds; ``build_documents`` reaches the same documents without it.

    A film with more than ``links_per_bucket`` credit or genre links gets a bucket for each such
    number of them. Links are dealt out by their own id, so equal ones spread too, and each is
    copied to every bucket of the other kind: many tasks form the film's pairings.
    """
    catalog.open_all()
    def buckets(links: DataFrame, name: str) -> DataFrame:
        count = F.ceil(F.count("*") / links_per_bucket).cast("int")
        return links.groupBy(F.col("film_work_id").alias("id")).agg(count.alias(name)).where(F.col(name) > 1)

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("_link"), F.coalesce(count, F.lit(1))).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.coalesce(count, F.lit(1)) - 1))

    grid = buckets(catalog.person_film, "_credit_buckets").join(buckets(catalog.genre_film, "_genre_buckets"), "id", "full")
    persons = catalog.person.select(
        F.col("id").alias("_pid"), F.col("id").alias("person_id"), full_name("first_name", "last_name").alias("person_name")
    )
    credits = (
        catalog.person_film.select(F.col("film_work_id").alias("id"), F.col("id").alias("_link"), F.col("person_id").alias("_pid"), "role")
        .join(persons, "_pid", "left")
        .join(grid, "id", "left")
        .select("id", own("_credit_buckets").alias("_c"), every("_genre_buckets").alias("_g"), F.lit(True).alias("_credit"), "person_id", "person_name", "role")
    )
    named = catalog.genre.select(F.col("id").alias("_gid"), F.col("id").alias("genre_id"), F.col("name").alias("genre"))
    genres = (
        catalog.genre_film.select(F.col("film_work_id").alias("id"), F.col("id").alias("_link"), F.col("genre_id").alias("_gid"))
        .join(named, "_gid", "left")
        .join(grid, "id", "left")
        .select("id", every("_credit_buckets").alias("_c"), own("_genre_buckets").alias("_g"), F.lit(True).alias("_linked"), "genre_id", "genre")
    )
    films = catalog.film.select(*SCALARS).join(grid, "id", "left")
    films = films.withColumn("_c", every("_credit_buckets")).withColumn("_g", every("_genre_buckets"))
    # Only a film without any link of a kind keeps a row without one, not an empty bucket of a film with many.
    with_credits = films.join(credits, ["id", "_c", "_g"], "left").where("_credit_buckets is null or _credit")
    with_both = with_credits.join(genres, ["id", "_c", "_g"], "left").where("_genre_buckets is null or _linked")
    return with_both.select(*WIDE_COLUMNS)


def fold_wide(wide: DataFrame, dedupe: str = "name") -> DataFrame:
    """Fold wide rows back into one document per film id.

    One aggregation by film: scalars from any row (they are equal), the
    distinct counting credits and named genres as sets. The sets are built
    partially in each task first, so the one shuffle by film id carries at
    most one partial row per film and task, however many pairings it had.
    """
    counting = F.col("role").isin(list(ROLES)) & F.col("person_name").isNotNull()
    credit = F.when(
        counting,
        F.struct("role", trim_unicode("person_name").alias("name"), "person_id"),
    )
    genre = F.when(
        F.col("genre").isNotNull(),
        F.struct(F.col("genre_id").alias("id"), F.col("genre").alias("name")),
    )
    folded = wide.groupBy("id").agg(
        *[F.any_value(c).alias(c) for c in SCALARS if c != "id"],
        F.collect_set(credit).alias("_credits"),
        F.array_sort(F.collect_set(genre)).alias("genre"),
    )
    return _assemble(people_from_credit_sets(folded, dedupe), None, None)
