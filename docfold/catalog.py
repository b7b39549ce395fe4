"""The film catalog: five source tables, as one bundle of DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.sources.schemas import TABLES
from docfold.sources.tables import read_jdbc, read_table


Table = DataFrame | Callable[[], DataFrame]


class Catalog:
    """The relational source of the film documents.

    ``film`` is the root table; ``person_film`` and ``genre_film`` link it
    many-to-many to ``person`` and ``genre``. Each is given as a DataFrame or as a
    function that opens it, which is called when a job first needs the table.
    """

    def __init__(self, film: Table, person: Table, genre: Table, person_film: Table, genre_film: Table):
        self._tables = {"film": film, "person": person, "genre": genre, "person_film": person_film, "genre_film": genre_film}

    def _open(self, name: str) -> DataFrame:
        if not isinstance(self._tables[name], DataFrame):
            self._tables[name] = self._tables[name]()
        return self._tables[name]

    film = property(lambda self: self._open("film"))
    person = property(lambda self: self._open("person"))
    genre = property(lambda self: self._open("genre"))
    person_film = property(lambda self: self._open("person_film"))
    genre_film = property(lambda self: self._open("genre_film"))

    def open_all(self) -> "Catalog":
        """Open the tables side by side, for jobs that need them all."""
        with ThreadPoolExecutor(len(self._tables)) as pool:
            list(pool.map(self._open, self._tables))
        return self

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Catalog":
        """The five tables of a catalog folder in their declared schemas."""
        return cls(
            film=partial(read_table, spark, root, "film_work"),
            person=partial(read_table, spark, root, "person"),
            genre=partial(read_table, spark, root, "genre"),
            person_film=partial(read_table, spark, root, "person_film_work"),
            genre_film=partial(read_table, spark, root, "genre_film_work"),
        )

    @classmethod
    def from_jdbc(
        cls,
        spark: SparkSession,
        url: str,
        properties: dict[str, str] | None = None,
        tables: dict[str, str] | None = None,
        partition_column: str = "created",
        bounds: tuple[str, str] | None = None,
        num_partitions: int = 1,
    ) -> "Catalog":
        """Read the five tables from a relational database over JDBC.

        ``tables`` maps catalog names (film_work, person, genre,
        person_film_work, genre_film_work) to database table names. With
        ``bounds`` each table is read by ``num_partitions`` parallel range
        queries on ``partition_column`` (ids are text, so a timestamp column
        such as ``created`` serves); filters applied later, such as
        ``modified > mark``, are pushed into every query.
        """
        names = {n: n for n in ("film_work", "person", "genre", "person_film_work", "genre_film_work")}
        names.update(tables or {})

        def load(name: str) -> DataFrame:
            lower, upper = bounds if bounds else (None, None)
            return read_jdbc(
                spark,
                url,
                names[name],
                TABLES[name],
                partition_column=partition_column if bounds else None,
                lower_bound=lower,
                upper_bound=upper,
                num_partitions=num_partitions,
                properties=properties,
            )

        return cls(
            film=partial(load, "film_work"),
            person=partial(load, "person"),
            genre=partial(load, "genre"),
            person_film=partial(load, "person_film_work"),
            genre_film=partial(load, "genre_film_work"),
        )

    def scoped(self, film_ids: DataFrame) -> "Catalog":
        """The catalog restricted to the films in ``film_ids`` (one ``id`` column).

        Films and both link tables are semi-joined on the ids before any
        document work, so only the scoped films' links are shuffled later.
        Persons and genres stay whole: a scoped film keeps all its links.
        """
        ids = film_ids.select(F.col("id").alias("film_work_id"))
        return Catalog(
            film=lambda: self.film.join(film_ids.select("id"), "id", "left_semi"),
            person=lambda: self.person,
            genre=lambda: self.genre,
            person_film=lambda: self.person_film.join(ids, "film_work_id", "left_semi"),
            genre_film=lambda: self.genre_film.join(ids, "film_work_id", "left_semi"),
        )
