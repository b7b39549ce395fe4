"""Pack documents into training sequences of a fixed length, in order.

The tokens of each input partition form one stream, every document followed by an
end token. Dynamic programming chooses where to cut the stream into sequences: a
sequence pays for its padding, and a cut pays for breaking a sentence or a document.
Of all earlier cuts within reach the best one is always at the head of a monotone
queue, so the work is linear in the number of possible cuts.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.llm.bpe import SPLIT, byte_letters, encoder_for
from docfold.llm.shipping import ship_package

# What a cut costs, in tokens of padding: after a document, after a sentence, elsewhere.
CUT_COSTS = (0, 2, 16)
# Inside sentences a cut is possible after every so many tokens.
GRID = 16
PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)


@lru_cache(maxsize=2)
def tokenizer_for(spec: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """A tokenizer with the vocabulary of a byte-level BPE file, and which tokens end a sentence."""
    model = json.loads(spec)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
    ends = np.zeros(max([*ranks.values(), *special.values()]) + 1, bool)
    ends[[i for raw, i in ranks.items() if raw.rstrip(b"\"')").endswith((b".", b"!", b"?", b"\n"))]] = True
    return tiktoken.Encoding("corpus", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens=special), ends


def token_ids(spec: bytes, text: str) -> np.ndarray:
    """The ids of a text. The fast tokenizer gives up on very long runs of white space; then the exact encoder steps in."""
    try:
        return tokenizer_for(spec)[0].encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.frombuffer(encoder_for(spec).encode(text), "<u4")


def best_cuts(at: list[int], cost: list[int], size: int) -> list[int]:
    """The cheapest cuts of a stream into sequences of at most ``size`` tokens.

    ``at`` has the possible cuts in order, from 0 to the end of the stream, none further than ``size`` from the
    next. A sequence from i to j costs its padding, ``size - (at[j] - at[i])``, and ``cost[j]``.
    """
    total, back = [0] * len(at), [0] * len(at)
    queue = deque([0])  # cuts within reach; total + at grows from the head on
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0]] < here - size:
            queue.popleft()
        i = back[j] = queue[0]
        key = total[i] + at[i] + size + cost[j]
        total[j] = key - here
        while queue and total[queue[-1]] + at[queue[-1]] >= key:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = back[j]
    return [0, *reversed(cuts)]


def last_cuts(start: int, end: int, size: int, cost: int) -> list[int]:
    """Ends of the last sequences: powers of two need no padding, so the rest is cut into them."""
    cuts = []
    while start < end:
        rest = end - start
        start += rest if size - rest <= cost else 1 << (rest.bit_length() - 1)
        cuts.append(start)
    return cuts


class Stream:
    """Tokens of documents that are not yet in a sequence."""

    def __init__(self, ends_sentence: np.ndarray, size: int, first_sequence: int):
        self.ends_sentence, self.size, self.sequence = ends_sentence, size, first_sequence
        self.docs: list[tuple[int | None, int, int]] = []  # id, tokens already gone, tokens in all
        self.ids: list[np.ndarray] = []
        self.held = 0

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc, 0, len(ids)))
        self.ids.append(ids)
        self.held += len(ids)

    def flush(self, last: bool) -> pa.RecordBatch:
        """Pieces of all full sequences; the last one waits for more unless the input is over."""
        ids = np.concatenate(self.ids)
        doc_end = np.cumsum([len(x) for x in self.ids])
        after_doc, after_sentence, inside = CUT_COSTS
        cost = np.full(len(ids) + 1, -1, np.int64)
        cost[::GRID] = inside
        cost[np.flatnonzero(self.ends_sentence[ids]) + 1] = after_sentence
        cost[doc_end] = after_doc
        at = np.flatnonzero(cost >= 0)
        cuts = best_cuts(at.tolist(), cost[at].tolist(), self.size)
        if last:
            cuts = cuts[:-1] + last_cuts(cuts[-2], cuts[-1], self.size, inside)
        else:
            cuts = cuts[:-1]
        pieces = self._pieces(ids, doc_end, np.array(cuts))
        keep = next((k for k, e in enumerate(doc_end) if e > cuts[-1]), len(self.docs))
        self.docs, self.ids, ends = self.docs[keep:], self.ids[keep:], doc_end[keep:]
        if self.docs:
            gone = len(self.ids[0]) - int(ends[0] - cuts[-1])
            self.ids[0] = self.ids[0][gone:]
            self.docs[0] = (self.docs[0][0], self.docs[0][1] + gone, self.docs[0][2])
        self.held = sum(map(len, self.ids))
        self.sequence += len(cuts) - 1
        return pieces

    def _pieces(self, ids: np.ndarray, doc_end: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
        end = np.union1d(doc_end[doc_end <= cuts[-1]], cuts[1:])
        start = np.concatenate([[0], end[:-1]])[: len(end)]
        doc = np.searchsorted(doc_end, start, "right")
        sequence = np.searchsorted(cuts, start, "right") - 1
        raw = ids.astype("<u4").tobytes()
        gone = np.array([g for _, g, _ in self.docs])
        doc_start = np.concatenate([[0], doc_end[:-1]])
        columns = [
            pa.array([self.docs[d][0] for d in doc.tolist()], pa.int64()),
            start - doc_start[doc] + gone[doc],
            end - start,
            pa.array([raw[4 * a : 4 * b] for a, b in zip(start.tolist(), end.tolist())], pa.binary()),
            pa.array([self.docs[d][2] for d in doc.tolist()], pa.int64()),
            self.sequence + sequence,
            start - cuts[sequence],
        ]
        return pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], schema=PIECES)


def pack_partition(spec: bytes, size: int, end_id: int, block_tokens: int) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends_sentence = tokenizer_for(spec)[1]
        stream = Stream(ends_sentence, size, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                stream.add(doc, np.append(token_ids(spec, text.as_py() or ""), np.uint32(end_id)))
                if stream.held >= block_tokens:
                    yield stream.flush(last=False)
        if stream.held:
            yield stream.flush(last=True)

    return pack


def pack_documents(
    docs: DataFrame, tokenizer_path: str, sequence_tokens: int = 2048, end_id: int = 1, block_tokens: int = 1 << 18
) -> DataFrame:
    """Pieces of documents, placed in sequences of at most ``sequence_tokens`` tokens.

    ``docs`` has ``doc_id`` (whole number) and ``text``; other columns are left out.
    Documents keep their order within each partition of the input, and every token
    lies in exactly one piece. A sequence is meant to be padded to ``sequence_tokens``
    unless its length is a power of two, which the last few sequences of a partition use.
    Cuts are chosen over blocks of ``block_tokens`` tokens, which bounds a task's memory.

    Returns doc_id, start (tokens of the document before the piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens (of the whole document, with its end
    token), sequence_id and offset (where the piece begins in its sequence). A null or empty text is its
    end token alone, a null id stays null, repeated rows are packed each time, and an
    empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_path, "rb") as file:
        spec = file.read()
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        pack_partition(spec, sequence_tokens, end_id, block_tokens),
        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint",
    )
