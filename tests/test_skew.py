"""A person holding a third of all credits: adaptive execution splits the skewed join."""

import datetime as dt

from pyspark.sql import functions as F

from docfold.catalog import Catalog
from docfold.operators import documents as docs
from docfold.sources.schemas import FILM, GENRE, GENRE_FILM, PERSON, PERSON_FILM

T0 = dt.datetime(2021, 1, 1)

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4096",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_hot_person_join_is_split(spark):
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        n = 30_000
        credits = spark.range(n).select(
            F.concat(F.lit("c"), F.col("id").cast("string")).alias("id"),
            F.concat(F.lit("f"), (F.col("id") % 3000).cast("string")).alias("film_work_id"),
            # A third of all credits name the placeholder person p0.
            F.when(F.col("id") % 3 == 0, F.lit("p0"))
            .otherwise(F.concat(F.lit("p"), (F.col("id") % 2000 + 1).cast("string")))
            .alias("person_id"),
            F.lit("actor").alias("role"),
            F.lit(T0).cast("timestamp_ntz").alias("created"),
        )
        persons = spark.range(2001).select(
            F.concat(F.lit("p"), F.col("id").cast("string")).alias("id"),
            F.lit("Various").alias("first_name"),
            F.concat(F.lit("Name"), F.col("id").cast("string")).alias("last_name"),
            F.lit(T0).cast("timestamp_ntz").alias("created"),
            F.lit(T0).cast("timestamp_ntz").alias("modified"),
        )
        catalog = Catalog(
            film=spark.createDataFrame([], FILM),
            person=spark.createDataFrame(persons.rdd, PERSON),
            genre=spark.createDataFrame([], GENRE),
            person_film=spark.createDataFrame(credits.rdd, PERSON_FILM),
            genre_film=spark.createDataFrame([], GENRE_FILM),
        )
        joined = docs.named_credits(catalog)
        rows = joined.collect()
        assert len(rows) == n
        assert sum(1 for r in rows if r.person_id == "p0") == n // 3
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "skew=true" in plan
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_film_pairings_are_salted(spark):
    n = 9_000
    # A third of all credits and half of all genre links name film f0.
    credits = spark.range(n).select(
        F.concat(F.lit("c"), F.col("id").cast("string")).alias("id"),
        F.when(F.col("id") % 3 == 0, F.lit("f0"))
        .otherwise(F.concat(F.lit("f"), (F.col("id") % 600 + 1).cast("string")))
        .alias("film_work_id"),
        F.lit("p0").alias("person_id"),  # all credits are equal but for their own id
        F.lit("actor").alias("role"),
        F.lit(T0).cast("timestamp_ntz").alias("created"),
    )
    links = spark.range(1200).select(
        F.concat(F.lit("l"), F.col("id").cast("string")).alias("id"),
        F.when(F.col("id") % 2 == 0, F.lit("f0"))
        .otherwise(F.concat(F.lit("f"), (F.col("id") % 600 + 1).cast("string")))
        .alias("film_work_id"),
        F.lit("g1").alias("genre_id"),
        F.lit(T0).cast("timestamp_ntz").alias("created"),
    )
    films = [(f"f{i}", "t", None, None, "movie", T0, T0) for i in range(0, 700)]
    catalog = Catalog(
        film=spark.createDataFrame(films, FILM),
        person=spark.createDataFrame([(f"p{i}", "A", "B", T0, T0) for i in range(50)], PERSON),
        genre=spark.createDataFrame([("g1", "Drama", None, T0, T0)], GENRE),
        person_film=spark.createDataFrame(credits.rdd, PERSON_FILM),
        genre_film=spark.createDataFrame(links.rdd, GENRE_FILM),
    )
    wide = docs.wide_rows(catalog, links_per_bucket=400)
    rows = wide.collect()
    c = {f"f{i}": 0 for i in range(700)}
    g = dict(c)
    for r in credits.collect():
        c[r.film_work_id] += 1
    for r in links.collect():
        g[r.film_work_id] += 1
    assert sum(1 for r in rows if r.id == "f0") == (n // 3) * 600
    assert len(rows) == sum(max(1, c[f]) * max(1, g[f]) for f in c)
    # The same rows as without salting, and the hot film's pairings come from several tasks.
    unsalted = docs.wide_rows(catalog, links_per_bucket=10 * n)
    assert sorted(rows) == sorted(unsalted.collect())
    # Tables of this size would be broadcast; large ones are shuffled by film and bucket.
    settings = {k: v for k, v in SKEW_CONF.items() if "roadcast" in k or "coalesce" in k}
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        fresh = docs.wide_rows(catalog, links_per_bucket=400)
        per_task = fresh.rdd.mapPartitions(lambda it: [sum(1 for r in it if r.id == "f0")]).collect()
    finally:
        for k, v in previous.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sum(1 for k in per_task if k) >= 3
