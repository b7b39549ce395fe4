"""NDJSON files, the bulk sender and JDBC reads."""

import glob
import json
import os

from pyspark.sql import functions as F

from docfold.catalog import Catalog
from docfold.operators import bulk
from docfold.operators import documents as docs
from docfold.sinks.ndjson import read_ndjson, write_ndjson
from docfold.sources.schemas import PERSON
from docfold.sources.tables import range_conditions, read_jdbc
from tests.golden import write_catalog


def test_ndjson_pairs_never_split(spark, scratch):
    root = write_catalog(os.path.join(scratch, "cat"))
    index_docs = docs.to_index_form(docs.build_documents(Catalog.read(spark, root)))
    actions = bulk.upsert_actions(index_docs, "m").unionByName(
        bulk.delete_actions(spark.createDataFrame([("gone",)], "id string"), "m").withColumn("source", F.lit(None).cast("string"))
    )
    path = write_ndjson(actions, os.path.join(scratch, "out"), max_actions_per_file=1)
    files = glob.glob(os.path.join(path, "part-*"))
    for name in files:
        text = open(name, encoding="utf-8").read()
        assert text.endswith("\n")
        lines = text.splitlines()
        assert len(lines) in (1, 2)
        action = json.loads(lines[0])
        if "index" in action:
            assert json.loads(lines[1])["id"] == action["index"]["_id"]
    back = {(r.op, r.id): r for r in read_ndjson(spark, path).collect()}
    assert set(back) == {("index", "f1"), ("index", "f2"), ("index", "f3"), ("index", "f4"), ("delete", "gone")}
    assert back[("delete", "gone")].source is None
    original = {r.id: r.source for r in actions.collect()}
    assert all(json.loads(back[("index", k)].source) == json.loads(v) for k, v in original.items() if k != "gone")


def test_jdbc_partitioned_read(spark):
    url = "jdbc:derby:memory:docfold_test;create=true"
    rows = [(str(i), f"First{i}", f"Last{i}", None, None) for i in range(50)]
    src = spark.createDataFrame(rows, "id string, first_name string, last_name string, created timestamp, modified timestamp").withColumn("n", F.col("id").cast("int"))
    src.write.format("jdbc").option("url", url).option("dbtable", "PERSON_SRC").mode("overwrite").save()
    df = read_jdbc(spark, url, "PERSON_SRC", PERSON, partition_column="n", lower_bound=0, upper_bound=50, num_partitions=4)
    assert df.rdd.getNumPartitions() == 4
    assert df.schema == PERSON
    assert sorted(r.id for r in df.collect()) == sorted(r[0] for r in rows)


def _load_derby(spark, url, rows):
    """Create and fill tables in an in-process Derby database through plain JDBC."""
    from tests.golden import SCHEMAS

    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url)
    types = {"string": "VARCHAR(2000)", "double": "DOUBLE", "timestamp[us]": "TIMESTAMP"}
    try:
        for name, table_rows in rows.items():
            if name not in ("film_work", "person", "genre", "person_film_work", "genre_film_work"):
                continue
            fields = SCHEMAS[name]
            columns = ", ".join(f"{f.name} {types[str(f.type)]}" for f in fields)
            conn.createStatement().execute(f"CREATE TABLE {name.upper()} ({columns})")
            marks = ", ".join("?" for _ in fields)
            insert = conn.prepareStatement(f"INSERT INTO {name.upper()} VALUES ({marks})")
            for row in table_rows:
                for i, f in enumerate(fields, start=1):
                    value = row[f.name]
                    if value is None:
                        insert.setNull(i, {"string": 12, "double": 8, "timestamp[us]": 93}[str(f.type)])
                    elif str(f.type) == "string":
                        insert.setString(i, value)
                    elif str(f.type) == "double":
                        insert.setDouble(i, float(value))
                    else:
                        insert.setTimestamp(i, jvm.java.sql.Timestamp.valueOf(value.isoformat(sep=" ")))
                insert.executeUpdate()
    finally:
        conn.close()


def test_catalog_from_jdbc_gives_the_same_documents(spark, scratch):
    from tests.golden import ROWS

    root = write_catalog(os.path.join(scratch, "cat"))
    url = "jdbc:derby:memory:docfold_catalog;create=true"
    _load_derby(spark, url, ROWS)
    names = ("film_work", "person", "genre", "person_film_work", "genre_film_work")
    catalog = Catalog.from_jdbc(
        spark, url, tables={n: n.upper() for n in names},
        bounds=("2020-01-01 00:00:00", "2021-03-01 00:00:00"), num_partitions=3,
    )
    assert catalog.person_film.rdd.getNumPartitions() == 3
    from_parquet = sorted(docs.build_documents(Catalog.read(spark, root)).collect())
    assert sorted(docs.build_documents(catalog).collect()) == from_parquet


def test_ranges_take_in_every_value_once():
    assert range_conditions("n", 0, 9, 3) == ["n < 3.0 OR n IS NULL", "n >= 3.0 AND n < 6.0", "n >= 6.0"]
    assert range_conditions("at", "2021-01-01", "2021-01-03", 2) == ["at < '2021-01-02 00:00:00' OR at IS NULL", "at >= '2021-01-02 00:00:00'"]
    assert range_conditions("n", 0, 9, 1) == ["1 = 1"]
