"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Fingerprints that differ in few bits are found by walking the binary trie of all
distinct fingerprints against itself: two nodes are visited together, a bit in
which they differ is charged to the pair, and a pair over the budget is dropped
with everything below it. To deal the work out, the bits are cut into one piece more than
may differ, so that close fingerprints agree in a piece. For each piece, tasks join the tries of
fingerprints that agree in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.llm.components import connected_components
from docfold.llm.shipping import ship_package
from docfold.session import materialize

SEED = 42


def shingle_hashes(text: str | None, shingle_words: int) -> np.ndarray:
    """XXH64 of every run of ``shingle_words`` words; of all words if there are fewer."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) <= shingle_words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-shingle_words].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle_words - 1 :] - 1).tolist())]
    return np.array(hashes, np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of the hashes."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at : at + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text as a signed 64-bit number.

    ASCII letters are lower-cased and repeated shingles count each time. A null text
    or one without words gives zero.
    """

    @F.pandas_udf("bigint")
    def of_texts(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([majority_bits(shingle_hashes(t, shingle_words)) for t in batch], dtype="int64")

    return of_texts(text)


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The number of bits in which the fingerprints differ."""
    return np.bitwise_count(a ^ b)


def close_pairs(
    left: np.ndarray, right: np.ndarray, budget: int, leaf: int = 64, agree: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in two sorted arrays of fingerprints at most ``budget`` bits apart.

    Finds all that agree in their ``agree`` highest bits, and possibly some that don't.

    Walks both tries level by level. A node is a range of the sorted array, and a
    row of ``pairs`` holds a node of each trie and the bits left of the budget. Pairs
    of small nodes are compared outright. Comes in parts of bounded size.
    """
    pairs = np.array([[0, len(left), 0, len(right), budget]], np.int64)
    for bit in range(63, -2, -1):
        size = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2])
        pairs, size = pairs[size > 0], size[size > 0]
        small = (size <= leaf) | (bit < 0)
        yield from _compare(left, right, pairs[small], size[small], budget)
        pairs = pairs[~small]
        if not len(pairs):
            return
        split_left, split_right = (_split(x, pairs[:, k], pairs[:, k + 1], bit) for x, k in ((left, 0), (right, 2)))
        halves = []
        for i in (0, 1):
            for j in (0, 1):
                if i != j and bit >= 64 - agree:
                    continue
                rest = pairs[:, 4] - (i != j)
                a = (pairs[:, 0], split_left) if i == 0 else (split_left, pairs[:, 1])
                b = (pairs[:, 2], split_right) if j == 0 else (split_right, pairs[:, 3])
                halves.append(np.stack([*a, *b, rest], axis=1)[rest >= 0])
        pairs = np.concatenate(halves)


def _split(values: np.ndarray, start: np.ndarray, end: np.ndarray, bit: int) -> np.ndarray:
    """Where the fingerprints with this bit set begin in each range, whose higher bits agree."""
    above = (values[start] >> np.uint64(bit) | np.uint64(1)) << np.uint64(bit)
    return np.clip(np.searchsorted(values, above), start, end)


def _compare(left, right, pairs, size, budget, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Close pairs among all combinations within the given pairs of nodes."""
    part = np.cumsum(size) // most
    for k in np.unique(part):
        own, n = pairs[part == k], size[part == k]
        of = np.repeat(np.arange(len(own)), n)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
        width = (own[:, 3] - own[:, 2])[of]
        a, b = own[of, 0] + nth // width, own[of, 2] + nth % width
        near = differing_bits(left[a], right[b]) <= budget
        yield a[near], b[near]


class Forest:
    """Union-find over numbers 0 to n - 1; the root of a set is its smallest number."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (higher := self.root[self.root] != self.root).any():
                self.root[higher] = self.root[self.root[higher]]


def rotated(prints: np.ndarray, bits: int) -> np.ndarray:
    """The fingerprints with their bits moved up, the highest ones coming round to the bottom."""
    return prints << np.uint64(bits) | prints >> np.uint64(64 - bits) if bits else prints


def join_tries(budget: int, width: int) -> Callable:
    """Links between fingerprints that agree in one piece of ``width`` bits.

    Gives each document's link to the smallest document it reaches here, not every
    pair, so a group of many near copies stays as small as its members.
    """

    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by("first_doc")  # so that the root of a set is its smallest document
        docs = table["first_doc"].to_numpy()
        prints = rotated(table["print"].to_numpy().view(np.uint64), table["piece"][0].as_py() * width)
        order = np.argsort(prints)
        forest = Forest(len(docs))
        for a, b in close_pairs(prints[order], prints[order], budget, agree=width):
            forest.join(order[a], order[b])
        linked = np.flatnonzero(forest.root != np.arange(len(docs)))
        return pa.table({"a": docs[forest.root[linked]], "b": docs[linked]})

    return links


def near_fingerprints(prints: DataFrame, max_bits: int = 2, task_prints: int = 1 << 16) -> DataFrame:
    """Links (a, b) that connect the documents of close fingerprints.

    ``prints`` has distinct fingerprints (print) with their smallest document (first_doc). Each is copied once for
    every piece, ``max_bits`` + 1 times, however many there are. A task gets the fingerprints of many values of a piece, about
    ``task_prints``, or at least all that agree in it.
    """
    ship_package(prints.sparkSession)
    width = 64 // (max_bits + 1)
    shares = max(64, prints.count() // task_prints)
    dealt = prints.select("print", "first_doc", F.explode(F.array(*map(F.lit, range(max_bits + 1)))).alias("piece"))
    piece = F.expr(f"shiftrightunsigned(print, 64 - {width} - piece * {width})").bitwiseAND((1 << width) - 1)
    share = F.pmod(F.xxhash64(piece), F.lit(shares))
    return dealt.withColumn("share", share).groupBy("piece", "share").applyInArrow(join_tries(max_bits, width), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The group of near copies that each document belongs to.

    ``docs`` has ``doc_id`` (whole number) and ``text``; other columns are left out.
    Two documents are linked if their fingerprints differ in at most ``max_bits`` bits,
    and links carry on: a group is all documents reachable from each other.

    Returns for each row doc_id, fingerprint (16 hexadecimal digits) and component_id
    (the smallest id in the group). Null and empty texts have fingerprint zero and so
    form one group. A row without an id gets the group of its fingerprint, null if no
    row with an id shares it. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    marked = materialize(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), fingerprint(F.col("text").cast("string"), shingle_words).alias("print")))
    prints = materialize(marked.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("first_doc")))
    groups = connected_components(near_fingerprints(prints, max_bits))
    component = F.coalesce("component", "first_doc").alias("component_id")
    named = prints.join(groups, F.col("first_doc") == F.col("node"), "left").select("print", component)
    return marked.join(named, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id.

    Groups are those of ``near_duplicates``, but of rows instead of ids: rows that share an id or have none
    go only if they are near copies of a row that stays. A row without an id stays only if
    its whole group has none. Null texts and texts without words are near copies of each other.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    row_key = F.sha2(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" "), text).cast("binary"), 256)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), row_key.alias("row_key"))
    marked = docs.select(fingerprint(text, shingle_words).alias("print"), row.alias("row"))
    prints = materialize(marked.groupBy("print").agg(F.min("row").alias("row")))
    # Fingerprints stand for themselves here, as ids may be shared by unlike texts.
    groups = connected_components(near_fingerprints(prints.select("print", F.col("print").alias("first_doc")), max_bits))
    grouped = prints.join(groups, F.col("print") == F.col("node"), "left").groupBy(F.coalesce("component", "print"))
    first = grouped.agg(F.min("row").alias("row")).select("row.row_key")
    # The whole row travels as one column, so that its own columns may have any names.
    columns = F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in docs.columns])
    return docs.select(row_key.alias("row_key"), columns.alias("row")).join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
