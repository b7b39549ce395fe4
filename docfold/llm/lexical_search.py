"""Rank documents for a set of queries by the terms they share.

A task turns the documents it reads into Bloom signatures and lays them out as bit slices:
one bitmap over the documents for each bit position. The bitmaps of a query's terms, one for a term
being there and one for its being there twice, hold every document that has the term and a few more. Their
weighted sums bound each document's score from above. Documents whose bound stays below the scores
already found can't be among the best; all others are scored exactly.
"""

from __future__ import annotations

import bisect
import math
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docfold.llm.shipping import ship_package
from docfold.llm.terms import LETTERS_AND_DIGITS, terms_of, utf8

UNIT = 1_000_000_000
BITS_PER_TERM = 8
PIECE_BYTES, PIECE_DOCS = 1 << 22, 1024  # texts whose signatures are made together
BLOCK_QUERY_BYTES = 1 << 18  # texts of queries that one pass over the documents answers
TWICE = 0x5851F42D4C957F2D


def part_of(tf: int, length: int) -> int:
    """What ``tf`` occurrences are worth in a document whose length factor is ``length``."""
    return UNIT * tf // (1000 * tf + 8 * length)


def length_factor(n: int, n_docs: int, n_terms: int) -> int:
    """10 and up to 90 times a document's length against the average."""
    return 10 + 90 * n * n_docs // n_terms


def count_documents(terms: set[bytes]) -> Callable:
    """Documents and terms in all (under a null term), and documents that hold each of ``terms``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = total = 0
        found: Counter = Counter()
        for batch in batches:
            for text in utf8(batch["text"]):
                own = terms_of(text, LETTERS_AND_DIGITS)
                docs += bool(own)
                total += len(own)
                found.update(terms.intersection(own))
        columns = [pa.array([None, *found], pa.binary()), pa.array([docs, *found.values()], pa.int64()), pa.array([total] + [0] * len(found), pa.int64())]
        yield pa.record_batch(columns, ["term", "docs", "total"])

    return run


class Slices:
    """Bit slices of the signatures of some documents: a bitmap over the documents for each bit position."""

    def __init__(self, docs: list[Counter]):
        sizes = [len(d) for d in docs]
        self.n = len(docs)
        self.mask = (1 << (BITS_PER_TERM * max(sizes)).bit_length()) - 1
        keys = np.fromiter(map(hash, chain.from_iterable(docs)), np.int64, sum(sizes))
        twice = np.fromiter(chain.from_iterable(d.values() for d in docs), np.int64, sum(sizes)) > 1
        owner = np.repeat(np.arange(self.n), sizes)
        bits = np.zeros((self.mask + 1, self.n), bool)
        for k, d in ((keys, owner), (keys[twice] ^ TWICE, owner[twice])):
            for at in self.positions(k):
                bits[at, d] = True
        self.rows = np.packbits(bits, axis=1)

    def positions(self, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        return keys & self.mask, (keys >> 21) & self.mask, (keys >> 42) & self.mask

    def having(self, keys: np.ndarray) -> np.ndarray:
        """For each key, the documents that may hold it, as numbers 0 and 1."""
        a, b, c = self.positions(keys)
        return np.unpackbits(self.rows[a] & self.rows[b] & self.rows[c], axis=1, count=self.n)


def rank_documents(queries: list[dict[bytes, int]], n_docs: int, n_terms: int, top: int) -> Callable:
    """The best documents of a task for each query, given as terms with their weights."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = list(dict.fromkeys(chain.from_iterable(queries)))
        number = {t: i for i, t in enumerate(terms)}
        keys = np.fromiter(map(hash, terms), np.int64, len(terms))
        asked = [(np.array([number[t] for t in q], np.int64), np.array([*q.values()], np.float64), q) for q in queries]
        best: list[list[tuple[int, int]]] = [[] for _ in queries]  # (-score, document), best first

        def search(ids: list[int], docs: list[Counter]) -> None:
            slices = Slices(docs)
            once, twice = slices.having(keys), slices.having(keys ^ TWICE)
            lengths = [length_factor(d.total(), n_docs, n_terms) for d in docs]
            one = np.array([part_of(1, m) for m in lengths], np.float64)
            more = np.array([part_of(max(d.values()), m) for d, m in zip(docs, lengths)], np.float64) - one
            for (at, weights, query), found in zip(asked, best):
                bound = one * (weights @ once[at].astype(np.float64)) + more * (weights @ twice[at].astype(np.float64))
                least = -found[-1][0] if len(found) == top else 1
                open_ = np.flatnonzero(bound >= least)
                for i in open_[np.argsort(-bound[open_], kind="stable")].tolist():
                    if len(found) == top and bound[i] < -found[-1][0]:
                        break
                    doc, m = docs[i], lengths[i]
                    score = sum(w * part_of(doc[t], m) for t, w in query.items() if t in doc)
                    if score > 0:
                        bisect.insort(found, (-score, ids[i]))
                        del found[top:]

        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), utf8(batch["text"])
            held, size = [], 0
            for i, text in enumerate(texts):
                if doc := Counter(terms_of(text, LETTERS_AND_DIGITS)):
                    held.append((len(doc).bit_length(), ids[i], doc))
                size += len(text)
                if held and (size > PIECE_BYTES or len(held) == PIECE_DOCS or i + 1 == len(texts)):
                    for length in {x[0] for x in held}:  # signatures fit documents of about one length
                        search(*map(list, zip(*(x[1:] for x in held if x[0] == length))))
                    held, size = [], 0
        rows = [(q, doc, -score) for q, found in enumerate(best) for score, doc in found]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in (list(zip(*rows)) or [()] * 3)], ["query", "doc_id", "score"])

    return run


def query_blocks(items: DataFrame) -> Iterator[tuple[list[int | None], list[set[bytes]]]]:
    """Ids and terms of the queries, in blocks of bounded size."""
    ids, terms, size = [], [], 0
    for row in items.select("item_id", F.col("text").cast("string").alias("text")).toLocalIterator():
        text = (row["text"] or "").encode()
        if size and size + len(text) > BLOCK_QUERY_BYTES:
            yield ids, terms
            ids, terms, size = [], [], 0
        ids.append(row["item_id"])
        terms.append(set(terms_of(text, LETTERS_AND_DIGITS)))
        size += len(text)
    yield ids, terms


def lexical_search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents (doc_id, text) with the highest scores for each item (item_id, text).

    Terms are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z lower-cased. An item's
    terms count once each. A term weighs more the fewer documents hold it; what its occurrences add levels off, sooner
    in short documents. All is whole-number arithmetic, but for the logarithm in the weights.

    Returns item_id, rank (from 1), doc_id and score, only for scores above 0; equal scores go by doc_id. Null and
    empty texts have no terms and match nothing. Rows without a doc_id can't be named: they count in the
    statistics, but are never returned. Repeated rows of either table are ranked each. Empty tables give no rows.

    Items are read in blocks of a few megabytes, each answered by two passes over the documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    out = spark.createDataFrame([], "item_id bigint, query bigint, doc_id bigint, score bigint")
    start = 0
    for ids, terms in query_blocks(items):
        counted = docs.select("text").mapInArrow(count_documents(set().union(*terms)), "term binary, docs bigint, total bigint")
        counts = {r["term"] and bytes(r["term"]): r for r in counted.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("total").alias("total")).collect()}
        n_docs, n_terms = (counts[None]["docs"], counts[None]["total"]) if None in counts else (0, 0)
        if not n_docs:
            break
        weigh = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts[t]["docs"] + 1)))
        queries = [{t: w for t in sorted(own) if t in counts and (w := weigh(t))} for own in terms]
        found = docs.where("doc_id is not null").mapInArrow(rank_documents(queries, n_docs, n_terms, top), "query bigint, doc_id bigint, score bigint")
        known = spark.createDataFrame(list(enumerate(ids)), "query bigint, item_id bigint")
        out = out.unionByName(found.join(known, "query").withColumn("query", F.col("query") + start))
        start += len(ids)
    order = Window.partitionBy("item_id", "query").orderBy(F.desc("score"), "doc_id")
    return out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
