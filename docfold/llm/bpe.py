"""Exact byte-pair encoding by dynamic programming over prefixes.

For every prefix of a piece of text the last token of its encoding is unique.
It is found from left to right: an automaton over the vocabulary lists the
tokens that end at a position, and the one that fits is the token whose
predecessor, the last token of the shorter prefix, stays unmerged beside it.
Following the stored tokens back from the end gives the ids.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.llm.shipping import ship_package

# How the byte-level scheme splits a text before any merge.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
NEVER = 1 << 40


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Awkward(Exception):
    """White space beside a space: the text can't be cut at single spaces."""


class Pieces(dict):
    """Ids of strings seen lately, as little-endian 32-bit integers.

    When ``limit`` strings are held, they become the older ones, of which those seen again are taken over.
    """

    def __init__(self, encode, limit: int):
        super().__init__()
        self.encode, self.limit = encode, limit
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        ids = self.older.pop(piece, None)
        if ids is None:
            ids = self.encode(piece)
        self[piece] = ids
        return ids


class PrefixEncoder:
    """Encodes and decodes texts with a byte-level BPE vocabulary.

    ``spec`` is the content of a tokenizer file: vocabulary, ranked merges and
    special tokens. Texts of special tokens become those tokens. ``memory`` is
    how many recent pieces and token pairs are remembered; it bounds memory and
    changes no result.
    """

    def __init__(self, spec: bytes, memory: int = 300_000):
        model = json.loads(spec)
        letters = byte_letters()
        as_bytes = {t: bytes(letters[c] for c in t) for t in model["model"]["vocab"] if all(c in letters for c in t)}
        ids = model["model"]["vocab"]
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        size = max([*ids.values(), *special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, raw in as_bytes.items():
            self.token_bytes[ids[token]] = raw
        for token, i in special.items():
            self.token_bytes[i] = token.encode()
        self.made_at = [-1] * size
        self.parts = [(0, 0)] * size
        self.merge_rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.merge_rank[pair] = rank
            if self.made_at[whole] < 0:
                self.made_at[whole], self.parts[whole] = rank, pair
        self.endings = ahocorasick.Automaton()
        for token, raw in as_bytes.items():
            i = ids[token]
            if token not in special and (self.made_at[i] < 0 or self._seam_holds(*self.parts[i], whole=i)):
                self.endings.add_word(raw.decode("latin-1"), (i, len(raw)))
        self.endings.make_automaton()
        self.special = {k: np.uint32(v).tobytes() for k, v in special.items()}
        self.at_special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))))
        self.fits: dict[int, bool] = {}
        self.memory = memory
        self.packed = [np.uint32(i).tobytes() for i in range(size)]
        self.pieces = Pieces(self._encode_piece, memory // 4)
        self.spaced = Pieces(self._encode_spaced, memory)

    def _seam_holds(self, a: int, b: int, whole: int | None = None) -> bool:
        """Whether merging never joins the last part of ``a`` to the first of ``b``.

        Undoes the merges inside both tokens, latest first. At each step the two
        parts that touch must not have a merge that comes before the merges which
        took them into ``a`` and ``b``; of equal merges the left one comes first.
        With ``whole`` the outermost merge is the one that makes that token, and
        only earlier ones count.
        """
        made, parts, rank = self.made_at, self.parts, self.merge_rank
        a_until = b_until = NEVER if whole is None else made[whole]
        while True:
            joined = rank.get((a, b), NEVER)
            if joined < a_until and joined <= b_until and not (whole is not None and joined == made[whole]):
                return False
            if made[a] < 0 and made[b] < 0:
                return True
            if made[a] > made[b]:
                a_until, a = made[a], parts[a][1]
            else:
                b_until, b = made[b], parts[b][0]

    def _encode_piece(self, piece: str) -> bytes:
        raw = piece if piece.isascii() else piece.encode("utf-8", "surrogatepass").decode("latin-1")
        # For the prefix that ends with each byte: its last token, and with which byte the prefix before that ends.
        last, back = [-1] * len(raw), [-1] * len(raw)
        known = self.fits.get
        for end, (token, length) in self.endings.iter(raw):
            if last[end] < 0:
                start = end - length
                if start >= 0:
                    before = last[start]
                    if before < 0:
                        continue
                    holds = known(before << 20 | token)
                    if holds is None:
                        holds = self._remember_seam(before, token)
                    if not holds:
                        continue
                    back[end] = start
                last[end] = token
        packed, end = self.packed, len(raw) - 1
        ids = []
        while end >= 0:
            ids.append(packed[last[end]])
            end = back[end]
        ids.reverse()
        return b"".join(ids)

    def _remember_seam(self, before: int, token: int) -> bool:
        if len(self.fits) >= 4 * self.memory:
            self.fits.clear()
        holds = self.fits[before << 20 | token] = self._seam_holds(before, token)
        return holds

    def _encode_spaced(self, word: str) -> bytes:
        """The ids of a space and what follows up to the next space.

        A single space between two other characters always begins a piece.
        """
        if word.isascii() and word.isalpha():  # one piece, and remembered as this word
            return self._encode_piece(" " + word)
        if not word or word[0].isspace() or word[-1].isspace():
            raise Awkward
        first, *rest = SPLIT.findall(" " + word)
        if not rest:
            return self._encode_piece(first)
        return self.spaced[first[1:]] + b"".join(map(self.pieces.__getitem__, rest))  # "word," shares what "word" gave

    def _encode_plain(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            if first and not first[-1].isspace():
                return b"".join([*map(self.pieces.__getitem__, SPLIT.findall(first)), *map(self.spaced.__getitem__, rest)])
        except Awkward:
            pass
        return b"".join(map(self.pieces.__getitem__, SPLIT.findall(text)))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; null has none."""
        if not text:
            return b""
        if not any(token in text for token in self.special):
            return self._encode_plain(text)
        out, at = [], 0
        for m in self.at_special.finditer(text):
            out += [self._encode_plain(text[at : m.start()]), self.special[m[0]]]
            at = m.end()
        return b"".join([*out, self._encode_plain(text[at:])])

    def decode(self, ids: bytes) -> str:
        """The text of ids made by :meth:`encode`."""
        raw = b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return raw.decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder_for(spec: bytes) -> PrefixEncoder:
    """One encoder per process and vocabulary."""
    return PrefixEncoder(spec)


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """Each document's token ids (little-endian unsigned 32-bit) and the text they decode to.

    ``docs`` has doc_id and text; a null or empty text has no ids.
    """
    ship_package(docs.sparkSession)
    with open(path, "rb") as file:
        spec = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(spec)
        for batch in batches:
            ids = [encoder.encode(text) for text in batch["text"].to_pylist()]
            columns = [batch["doc_id"], pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id bigint, ids binary, decoded string"
    )
