"""How far the wording of each source departs from others of its language.

Every term of a language has a price in each of its sources, which follows from how
often it occurs there. Two sources differ at a term by (p - q)^2 / (p + q). The sum over
all terms needs only the joint table of two sources: how many terms have one price here and
another there. For a block of terms, a matrix with an indicator column for every pair of source
and price, multiplied by its own transpose, holds the joint tables of all sources at once.
Terms are dealt into blocks by how common they are: rare ones have few different prices.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfold.llm.shipping import ship_package
from docfold.llm.terms import LETTERS, terms_of, utf8
from docfold.session import materialize

SCALE = 1_000_000_000
HELD_TERMS = 400_000  # counts a task holds before it hands them on
BLOCK_TERMS = 64
BLOCK_LEVELS = 2048
COUNTED = "lang string, source string, term binary, count bigint, docs bigint"
SUMMED = "lang string, number int, other int, value bigint"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, by language and source, as far as a task sees them.

    An empty term stands for the source itself, so that one without terms is known too.
    """
    counts: dict[tuple, Counter] = defaultdict(Counter)
    docs: dict[tuple, Counter] = defaultdict(Counter)

    def held() -> pa.RecordBatch:
        rows = [(*key, term, n, docs[key][term]) for key, terms in counts.items() for term, n in terms.items()]
        columns = list(zip(*rows)) or [()] * 5
        kinds = (pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64())
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], ["lang", "source", "term", "count", "docs"])

    for batch in batches:
        for *key, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), utf8(batch["text"])):
            terms = terms_of(text, LETTERS)
            counts[*key].update(terms)
            counts[*key][b""] += 0
            docs[*key].update(set(terms))
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield held()
            counts.clear()
            docs.clear()
    yield held()


def price(count: Column, total: Column, n_terms: Column) -> Column:
    """1 + floor(SCALE * (count + 2) / (total + 2 * n_terms)), in whole numbers."""
    return F.call_function("div", (count + 2).cast("decimal(25,0)") * F.lit(SCALE).cast("decimal(10,0)"), (total + 2 * n_terms).cast("decimal(25,0)")) + 1


def difference(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / (p + q))."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def compare_sources(term: np.ndarray, source: np.ndarray, prices: np.ndarray, absent: np.ndarray) -> np.ndarray:
    """For every two sources, the sum of their differences over a block of terms.

    ``prices`` belongs to ``term`` and ``source``; elsewhere a source has its price ``absent``.
    """
    n_terms, n_sources = int(term.max()) + 1, len(absent)
    levels = np.tile(absent, (n_terms, 1))
    levels[term, source] = prices
    columns, at = np.unique(levels + (np.arange(n_sources) << 32), return_inverse=True)
    has = np.zeros((n_terms, len(columns)), np.float32)
    has[np.repeat(np.arange(n_terms), n_sources), at.ravel()] = 1
    owner, level = columns >> 32, columns & 0xFFFFFFFF
    out = np.zeros((n_sources, n_sources), np.int64)
    for a in range(0, len(columns), BLOCK_LEVELS):
        for b in range(a, len(columns), BLOCK_LEVELS):
            joint = has[:, a : a + BLOCK_LEVELS].T @ has[:, b : b + BLOCK_LEVELS]  # whole numbers up to the block's terms: exact
            x, y = np.nonzero(joint)
            p, q = level[a + x], level[b + y]
            value = (p - q) ** 2 // (p + q) * joint[x, y].astype(np.int64)
            pair = owner[a + x] * n_sources + owner[b + y]
            # A block's sums stay below 2 ** 53, where doubles are exact.
            sums = np.bincount(pair, value, n_sources**2).astype(np.int64).reshape(n_sources, n_sources)
            out += sums if a == b else sums + sums.T
    return out


def whole_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows in order of language and term, cut between terms, with where each term starts and the last one ends."""

    def starts(table: pa.Table) -> np.ndarray:
        new = np.ones(table.num_rows, bool)
        lang, term = table["lang"], table["term"]
        changes = [pc.not_equal(c.slice(1), c.slice(0, table.num_rows - 1)).to_numpy() for c in (lang, term)]
        new[1:] = changes[0] | changes[1]
        return np.flatnonzero(new)

    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        at = starts(table)
        whole = (len(at) - 1) // BLOCK_TERMS * BLOCK_TERMS  # the last term may go on in the next batch
        if whole:
            yield table, at[: whole + 1]
        rest = table.slice(at[whole])
    if rest is not None:
        yield rest, np.append(starts(rest), rest.num_rows)


def sum_differences(absent: dict[str, np.ndarray]) -> Callable:
    """The sums over a task's terms for every two sources of a language. ``absent``: prices of terms a source lacks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for table, starts in whole_terms(batches):
            number, prices = table["number"].to_numpy(), table["price"].to_numpy()
            langs = table["lang"].take(pa.array(starts[:-1])).to_pylist()
            cuts = [0, *(i for i in range(1, len(langs)) if langs[i] != langs[i - 1]), len(langs)]
            for first, last in zip(cuts, cuts[1:]):
                lang = langs[first]
                for i in range(first, last, BLOCK_TERMS):
                    ends = starts[i : min(i + BLOCK_TERMS, last) + 1]
                    rows = slice(ends[0], ends[-1])
                    term = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
                    sums[lang] = sums.get(lang, 0) + compare_sources(term, number[rows], prices[rows], absent[lang])
        for lang, found in sums.items():
            a, b = np.nonzero(found)
            columns = [pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(found[a, b])]
            yield pa.record_batch(columns, ["lang", "number", "other", "value"])

    return run


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """How far each source departs from the others of its language, and by which terms it exceeds the language.

    ``docs`` has ``text``, ``lang`` and ``source``; a null in any of them counts as empty. Terms are runs of
    letters and of characters beyond ASCII, with A-Z lower-cased; those in fewer than ``min_docs`` documents of a
    language are left out. A term has the price 1 + floor(10^9 (n + 2) / (N + 2 V)), with n its occurrences, N those
    of all terms and V the number of terms.

    Returns lang, source, part, item, value and rank. Part ``pair`` compares a source with every other one of the
    language: ``value`` sums floor((p - q)^2 / (p + q)) over all terms, 0 if there are none. Part ``term`` names the
    ``top_terms`` terms that the source uses most beyond their price in the whole language. Ranks go from the largest
    value down, equal ones by item. Every source has its pairs, also one without terms; an empty table gives no rows.

    What a task and the driver hold of the sources is a few numbers each, or one for every two sources of a
    language, as many as the result has rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    counted = docs.select(text("lang"), text("source"), text("text")).mapInArrow(count_terms, COUNTED)
    counted = counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    is_term = F.col("term") != F.lit(b"")
    kept = materialize(
        counted.select(
            "lang", "source", "term", "count",
            F.sum("docs").over(of_term).alias("in_docs"),
            F.sum("count").over(of_term).alias("in_lang"),
            (is_term & (F.max("source").over(of_term) == F.col("source"))).cast("int").alias("one"),
        ).where((F.col("in_docs") >= min_docs) | ~is_term).drop("in_docs")
    )
    sources = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.sum("one").alias("n_terms")).collect()
    by_lang: dict[str, list] = defaultdict(list)
    for row in sorted(sources):
        by_lang[row["lang"]].append(row)
    rows, absent = [], {}
    for lang, own in by_lang.items():
        total, n_terms = sum(r["total"] for r in own), sum(r["n_terms"] for r in own)
        rows += [(lang, r["source"], i, r["total"], total, n_terms) for i, r in enumerate(own)]
        if n_terms:
            absent[lang] = np.array([1 + SCALE * 2 // (r["total"] + 2 * n_terms) for r in own], np.int64)
    known = spark.createDataFrame(rows, "lang string, source string, number int, total bigint, lang_total bigint, n_terms bigint")

    priced = kept.where(is_term).join(known, ["lang", "source"]).select(
        "lang", "source", "term", "number", "in_lang",
        price(F.col("count"), F.col("total"), F.col("n_terms")).alias("price"),
        price(F.col("in_lang"), F.col("lang_total"), F.col("n_terms")).alias("usual"),
    )
    alike = priced.select("lang", "in_lang", "term", "number", "price").repartitionByRange("lang", "in_lang", "term")
    sums = alike.sortWithinPartitions("lang", "in_lang", "term").mapInArrow(sum_differences(absent), SUMMED)
    sums = sums.groupBy("lang", "number", "other").agg(F.sum("value").alias("value"))
    others = known.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    pairs = known.join(others, "lang").where("number <> other").join(sums, ["lang", "number", "other"], "left")

    ranked = lambda df: df.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    pairs = ranked(pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).cast("bigint").alias("value")))
    terms = priced.where("price > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), difference(F.col("price"), F.col("usual")).alias("value")
    )
    return pairs.unionByName(ranked(terms).where(F.col("rank") <= top_terms))
