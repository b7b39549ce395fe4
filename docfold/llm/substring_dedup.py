"""Remove passages that an earlier document already holds.

Documents are factored against a reference made of the documents with smaller ids, as in relative Lempel-Ziv
parsing: from each word on, a factor follows one earlier document for as long as it can. A factor counts from
``phrase_words`` words on, and where one ends, the phrases that reach over its end are looked up as well.

The reference is split into indexed blocks. Each phrase belongs to the block of its anchor, the least hash of a few words
in it, so a document meets every block that can hold one of its phrases and no other, whatever the size of the corpus. Hashes
only say where to look: blocks index the words themselves and compare them.

Documents are dealt into groups by a hash of their id. First, groups learn which of their anchors other
documents have too. Then they send the passages around these to the blocks, once however many of their documents repeat them, and
hear which document has each phrase first. A passage that a third of the corpus shares thus costs a block one entry a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold.llm.shipping import ship_package
from docfold.llm.words import Words, blocks, sequence_hashes

SENT = "part int, block int, keys binary, docs binary, texts binary"
NO_DOC = np.int64(2**63 - 1)
NONE = np.zeros(0, np.int64)


def as_binary(texts: pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of each text; null becomes empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def doc_numbers(ids: pa.ChunkedArray) -> np.ndarray:
    """Document ids; null sorts after every id, so nothing is copied from it."""
    return ids.cast(pa.int64()).fill_null(int(NO_DOC)).to_numpy()


def among(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which keys are in the sorted array."""
    if not len(ordered):
        return np.zeros(len(keys), bool)
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys


class Anchors:
    """The anchor of every phrase in one group of documents, in the order of the documents' words."""

    def __init__(self, table: pa.Table, phrase_words: int, anchor_words: int):
        self.texts, self.ids, self.size = as_binary(table["text"]), doc_numbers(table["doc_id"]), phrase_words
        self.parts: list[tuple[int, int, int]] = []  # ranges of texts, and how many phrases each has
        anchors, docs, per_text = [NONE.astype(np.uint64)], [NONE], [NONE]
        for a, b in blocks(self.texts):
            words = Words(self.texts[a:b])
            at = words.windows(phrase_words)
            least = sequence_hashes(words.hashes(), anchor_words)
            reach, width = phrase_words - anchor_words + 1, 1
            while width < reach:  # the least of each phrase, by doubling
                step = min(width, reach - width)
                least = np.minimum(least[: len(least) - step], least[step:])
                width += step
            anchors.append(least[at] if len(at) else anchors[0])
            docs.append(self.ids[a:b][words.text[at]])
            per_text.append(np.maximum(words.count - phrase_words + 1, 0))
            self.parts.append((a, b, len(at)))
        self.anchors, self.docs, self.per_text = map(np.concatenate, (anchors, docs, per_text))

    def shared(self, elsewhere: np.ndarray) -> np.ndarray:
        """Which phrases have an anchor that another document holds too, in this group or (``elsewhere``) in others."""
        order = np.argsort(self.anchors, kind="stable")
        keys, docs = self.anchors[order], self.docs[order]
        if not len(keys):
            return np.zeros(0, bool)
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        several = np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first)
        return among(self.anchors, np.union1d(keys[first][several], elsewhere))


class Passages:
    """The stretches of a group's documents whose phrases have one shared anchor, each text once.

    ``texts`` are in order of ``keys``, their anchors, and have their words joined by a space; ``docs`` has the earliest document of each.
    Stretch i has the text ``number[i]`` and starts at phrase ``first[i]``; ``phrases`` is how many phrases a text has.
    """

    def __init__(self, found: Anchors, elsewhere: np.ndarray):
        shared = found.shared(elsewhere)
        texts: list[bytes] = []
        firsts, start = [NONE], 0
        for a, b, n in found.parts:
            anchors, own = found.anchors[start : start + n], np.flatnonzero(shared[start : start + n])
            if not len(own):
                start += n
                continue
            words = Words(found.texts[a:b])  # made anew: keeping the words of all texts would take several times their size
            at = words.windows(found.size)
            new = np.ones(len(own), bool)
            new[1:] = (at[own][1:] != at[own][:-1] + 1) | (anchors[own][1:] != anchors[own][:-1])
            ends = np.append(np.flatnonzero(new)[1:], len(own))[: new.sum()] - 1
            size = words.end - words.start
            place = np.cumsum(size + 1) - size - 1
            last = at[own[ends]] + found.size - 1
            joined = b" ".join(words.data.tobytes().split())
            texts += [joined[i:j] for i, j in zip(place[at[own[new]]].tolist(), (place[last] + size[last]).tolist())]
            firsts.append(start + own[new])
            start += n
        self.first = np.concatenate(firsts)
        anchors: dict[bytes, int] = dict(zip(texts, found.anchors[self.first].tolist()))
        earliest: dict[bytes, int] = {}
        for text, doc in zip(texts, found.docs[self.first].tolist()):
            if earliest.get(text, doc) >= doc:
                earliest[text] = doc
        ordered = sorted(anchors)  # so that every look at the same documents gives the same order
        keys = np.array([anchors[t] for t in ordered], np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.texts = keys[order], [ordered[i] for i in order.tolist()]
        self.docs = np.array([earliest[t] for t in self.texts], np.int64)
        self.phrases = np.array([t.count(b" ") + 2 - found.size for t in self.texts], np.int64)
        numbers = {t: i for i, t in enumerate(self.texts)}
        self.number = np.array([numbers[t] for t in texts], np.int64)


def to_blocks(part: int, keys: np.ndarray, docs: np.ndarray, texts: list[bytes], n_blocks: int) -> pa.Table:
    """One row for each block that owns some of the sorted keys, so never more rows than keys."""
    bounds = [0, *np.searchsorted(keys, np.array([(b << 64) // n_blocks for b in range(1, n_blocks)], np.uint64)), len(keys)]
    rows = [(b, x, y) for b, (x, y) in enumerate(zip(bounds, bounds[1:])) if x < y]
    return sent([part] * len(rows), [b for b, _, _ in rows], [keys[x:y] for _, x, y in rows], [docs[x:y] for _, x, y in rows], [b"\n".join(texts[x:y]) for _, x, y in rows])


def sent(part: list, block: list, keys: list[np.ndarray], docs: list[np.ndarray], texts: list[bytes]) -> pa.Table:
    packed = [pa.array([x.tobytes() for x in c], pa.binary()) for c in (keys, docs)]
    return pa.table([pa.array(part, pa.int32()), pa.array(block, pa.int32()), *packed, pa.array(texts, pa.binary())], ["part", "block", "keys", "docs", "texts"])


def unpack(table: pa.Table, column: str, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in table[column].to_pylist()]


def send_anchors(phrase_words: int, anchor_words: int, n_blocks: int) -> Callable:
    def send(table: pa.Table) -> pa.Table:
        keys = np.unique(Anchors(table, phrase_words, anchor_words).anchors)
        return to_blocks(table["part"][0].as_py(), keys, NONE, [], n_blocks)

    return send


def shared_anchors(table: pa.Table) -> pa.Table:
    """Tells each group which of its anchors other groups have too."""
    keys = unpack(table, "keys", np.uint64)
    known, times = np.unique(np.concatenate(keys), return_counts=True)
    told = [k[among(k, known[times > 1])] for k in keys]
    return sent(table["part"].to_pylist(), table["block"].to_pylist(), told, [NONE] * len(told), [b""] * len(told))


def send_passages(phrase_words: int, anchor_words: int, n_blocks: int) -> Callable:
    def send(table: pa.Table, told: pa.Table) -> pa.Table:
        if not table.num_rows:
            return sent([], [], [], [], [])
        found = Passages(Anchors(table, phrase_words, anchor_words), elsewhere(told))
        return to_blocks(table["part"][0].as_py(), found.keys, found.docs, found.texts, n_blocks)

    return send


def elsewhere(told: pa.Table) -> np.ndarray:
    return np.concatenate([NONE.astype(np.uint64), *unpack(told, "keys", np.uint64)])


def phrases_of(text: bytes, size: int) -> list[bytes]:
    """All phrases of ``size`` words of a text whose words are joined by a space."""
    at = [0, *accumulate(len(word) + 1 for word in text.split(b" "))]
    return [text[a : b - 1] for a, b in zip(at, at[size:])]


def look_up(phrase_words: int) -> Callable:
    """What an indexed block tells each group: the earliest document with each phrase of its passages."""

    def look(table: pa.Table) -> pa.Table:
        keys, texts = unpack(table, "keys", np.uint64), [t for x in table["texts"].to_pylist() for t in x.split(b"\n")]
        docs = np.concatenate(unpack(table, "docs", np.int64)).tolist()
        joined = np.concatenate(keys)
        order = np.argsort(joined, kind="stable")
        ends = np.append(np.flatnonzero(joined[order][1:] != joined[order][:-1]) + 1, len(order)).tolist()
        order = order.tolist()
        answers: list[list[int]] = [[]] * len(texts)
        start = 0
        for end in ends:
            same = order[start:end]
            start = end
            earliest: dict[bytes, int] = {}
            for i in same:
                earliest[texts[i]] = min(docs[i], earliest.get(texts[i], docs[i]))
            if len(earliest) == 1:  # no other passage to compare with
                ((text, doc),) = earliest.items()
                answer = {text: [doc] * (text.count(b" ") + 2 - phrase_words)}
            else:
                phrases = {text: phrases_of(text, phrase_words) for text in earliest}
                index: dict[bytes, int] = {}
                for text, doc in earliest.items():
                    for phrase in phrases[text]:
                        if index.get(phrase, doc) >= doc:
                            index[phrase] = doc
                answer = {text: [index[p] for p in own] for text, own in phrases.items()}
            for i in same:
                answers[i] = answer[texts[i]]
        cuts = np.cumsum([0, *map(len, keys)]).tolist()
        told = [np.array([d for answer in answers[a:b] for d in answer], np.int64) for a, b in zip(cuts, cuts[1:])]
        return sent(table["part"].to_pylist(), table["block"].to_pylist(), [NONE] * len(told), told, [b""] * len(told))

    return look


def factors(source: np.ndarray, doc: int, phrase_words: int) -> list[tuple[int, int, int]]:
    """Greedy factors of one document: first word, number of words, copied document.

    ``source`` has the earliest document that holds the phrase at each word. A factor goes on while that stays the same.
    """
    cuts = np.flatnonzero(np.concatenate([[True], source[1:] != source[:-1]]))
    ends = np.append(cuts[1:], len(source))
    return [(int(a), int(b - a) + phrase_words - 1, int(source[a])) for a, b in zip(cuts, ends) if source[a] < doc]


def cut(text: bytes, covered: np.ndarray) -> tuple[bytes, bytes]:
    """The words left of a text joined by a space, and its text without the covered words."""
    words = Words([text])
    keep = ~covered
    left = b" ".join([text[a:b] for a, b in zip(words.start[keep].tolist(), words.end[keep].tolist())])
    gone = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]])))
    out, at = [], 0
    for a, b in zip(gone[0::2].tolist(), gone[1::2].tolist()):
        out.append(text[at : int(words.start[a])])
        at = int(words.start[b]) if b < len(words.start) else len(text)
    return left, b"".join([*out, text[at:]])


def sources(found: Anchors, told: pa.Table) -> np.ndarray:
    """The earliest document with each phrase, as the blocks told; none for phrases no other document can have."""
    passages = Passages(found, elsewhere(told))
    rows = told.sort_by("block")
    earliest = np.concatenate([NONE, *unpack(rows, "docs", np.int64)])
    count = passages.phrases[passages.number]
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    begin = (np.cumsum(passages.phrases) - passages.phrases)[passages.number]
    out = np.full(len(found.anchors), NO_DOC)
    out[np.repeat(passages.first, count) + within] = earliest[np.repeat(begin, count) + within]
    return out


def remove_factors(phrase_words: int, anchor_words: int) -> Callable:
    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        found = Anchors(table, phrase_words, anchor_words)
        source = sources(found, told)
        repeated = source < found.docs
        ends = np.cumsum(found.per_text)
        n_words, n_removed, digests, kept, spans = [], [], [], [], []
        for text, doc, n, end in zip(found.texts, found.ids.tolist(), found.per_text.tolist(), ends.tolist()):
            own = slice(end - n, end)
            if not n or not repeated[own].any():
                words = text.split()
                n_words.append(len(words))
                n_removed.append(0)
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
                kept.append(text)
                spans.append([])
                continue
            spans.append(factors(source[own], doc, phrase_words))
            covered = np.zeros(n + phrase_words - 1, bool)
            for start, length, _ in spans[-1]:
                covered[start : start + length] = True
            left, rest = cut(text, covered)
            n_words.append(len(covered))
            n_removed.append(int(covered.sum()))
            digests.append(hashlib.sha256(left).hexdigest())
            kept.append(rest)
        span = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("source", pa.int64())])
        return pa.table(
            {
                "doc_id": table["doc_id"].cast(pa.int64()),
                "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "kept_sha256": pa.array(digests, pa.string()),
                "spans": pa.array([[dict(zip(("start", "length", "source"), s)) for s in x] for x in spans], pa.list_(span)),
                "other": table["other"],
            }
        )

    return remove


def remove_repeated_passages(
    docs: DataFrame, phrase_words: int = 13, anchor_words: int = 6, groups: int | None = None
) -> DataFrame:
    """Each document without the words that an earlier document already has in such a phrase.

    ``docs`` has ``doc_id`` (whole number) and ``text``. A word goes if it lies in
    ``phrase_words`` consecutive words that also start in a document with a smaller
    id; all documents are judged as given, not as left by earlier removals.

    Returns for each row: doc_id, kept_text (the text without those words), n_words,
    n_removed, kept_sha256 (of the words left, joined by a space), spans (factors:
    start, length in words, and the document copied from) and other (the remaining
    columns as a struct, whatever their names, null if there are none).

    A null text counts as empty and comes back empty. Rows without an id are never
    copied from, but lose what documents with an id already have. Rows that share
    an id are not copies of each other. An empty table gives an empty result.

    ``groups`` is the number of groups and of blocks, the number of shuffle
    partitions by default; each must fit in a task's memory.
    """
    spark = docs.sparkSession
    ship_package(spark)
    n = groups or int(spark.conf.get("spark.sql.shuffle.partitions"))
    quoted = lambda name: F.col("`" + name.replace("`", "``") + "`")
    rest = [quoted(c) for c in docs.columns if c not in ("doc_id", "text")]
    dealt = docs.select(
        # Rows without an id are dealt by their text, so that they don't all meet.
        F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(n)).cast("int").alias("part"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        (F.struct(*rest) if rest else F.lit(None).cast("struct<none:int>")).alias("other"),
    )
    by_part = lambda df: df.groupBy("part")
    shared = by_part(dealt).applyInArrow(send_anchors(phrase_words, anchor_words, n), SENT).groupBy("block").applyInArrow(shared_anchors, SENT)
    asked = by_part(dealt).cogroup(by_part(shared)).applyInArrow(send_passages(phrase_words, anchor_words, n), SENT)
    told = shared.unionByName(asked.groupBy("block").applyInArrow(look_up(phrase_words), SENT))
    result = T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("kept_text", T.StringType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("kept_sha256", T.StringType()),
            T.StructField("spans", T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "source")]))),
            dealt.schema["other"],
        ]
    )
    return by_part(dealt).cogroup(by_part(told)).applyInArrow(remove_factors(phrase_words, anchor_words), result)
