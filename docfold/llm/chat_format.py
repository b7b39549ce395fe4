"""Render conversations for training, with a loss mask aligned to the tokens.

A whole conversation becomes one text and is encoded once. The tokenizer reports
which characters each token covers, and a binary search in these sorted offsets
finds the tokens of each assistant turn. Turn marks are tokens of their own, so no
token lies across the edge of a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from docfold.llm.shipping import ship_package

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that steer a model in one chat format or another: <|...|>, <s>, </s>, [INST], [/INST].
# In texts a backslash goes after their first character; where some stand there already, one more.
CONTROL = regex.compile(r"(<)(\\*)(?=\||/?s>)|(\[)(\\*)(?=/?INST\])")
ESCAPED = regex.compile(r"(<)\\(\\*)(?=\||/?s>)|(\[)\\(\\*)(?=/?INST\])")
RENDERED = "conv_id bigint, text string, ids array<int>, starts array<int>, ends array<int>, loss array<boolean>"


def escape(text: str) -> str:
    """The text with its control strings disarmed."""
    return CONTROL.sub(lambda m: (m[1] or m[3]) + "\\" + (m[2] or m[4] or ""), text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return ESCAPED.sub(lambda m: (m[1] or m[3]) + (m[2] or m[4] or ""), text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """One text for all turns, and the character ranges of the assistant's texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        parts += [head, body, END]
        at += len(head)
        if role == "assistant":
            spans.append((at, at + len(body)))
        at += len(body) + len(END)
    return "".join(parts), spans


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a rendered conversation."""
    turns = [turn.split(TEXT, 1) for turn in text.split(TURN)[1:]]
    return [(unescape(role), unescape(body.removesuffix(END))) for role, body in turns]


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens cover characters of the spans."""
    mask = np.zeros(len(starts), bool)
    for a, b in spans:
        if a < b:
            mask[np.searchsorted(ends, a, "right") : np.searchsorted(starts, b, "left")] = True
    return mask


def text_under(mask: np.ndarray, text: str, starts: np.ndarray, ends: np.ndarray) -> str:
    """All text that the masked tokens cover, as it was before rendering."""
    out, at = [], 0
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    for a, b in zip(edges[0::2], edges[1::2]):
        out.append(unescape(text[max(at, int(starts[a])) : int(ends[b - 1])]))
        at = int(ends[b - 1])
    return "".join(out)


@lru_cache(maxsize=2)
def chat_tokenizer(spec: bytes) -> Tokenizer:
    """The tokenizer with the turn marks as additional special tokens."""
    tokenizer = Tokenizer.from_buffer(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens([AddedToken(t, special=True, normalized=False) for t in (TURN, TEXT, END)])
    return tokenizer


def render_batches(spec: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(spec)
        for batch in batches:
            texts, ids, starts, ends, masks = [], [], [], [], []
            for turns in batch["turns"].to_pylist():
                text, spans = render([(t["role"] or "", t["text"] or "") for t in turns])
                encoded = tokenizer.encode(text, add_special_tokens=False)
                start, end = np.array(encoded.offsets, np.int32).reshape(-1, 2).T
                texts.append(text)
                ids.append(encoded.ids)
                starts.append(start)
                ends.append(end)
                masks.append(loss_mask(start, end, spans))
            numbers = pa.list_(pa.int32())
            columns = [batch["conv_id"], pa.array(texts, pa.string()), *(pa.array(x, numbers) for x in (ids, starts, ends))]
            columns.append(pa.array(masks, pa.list_(pa.bool_())))
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "text", "ids", "starts", "ends", "loss"])

    return run


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """One rendered and encoded text for each conversation.

    ``turns`` has conv_id, turn, role and text; other columns are left out. Turns are
    ordered by turn, null first, and equal ones by role and text, so repeated rows stay. A null role
    or text counts as empty. Rows without conv_id form one conversation with a null id.

    Returns conv_id, text, ids, starts and ends (the characters of ``text`` each token
    covers) and loss (whether a token belongs to an assistant's text). An empty table gives
    an empty result. A conversation is one row and must fit in a task's memory.
    """
    ship_package(turns.sparkSession)
    with open(tokenizer_path, "rb") as file:
        spec = file.read()
    turn = F.struct("turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    whole = turns.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.mapInArrow(render_batches(spec), RENDERED)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            turns = read_turns(row["text"])
            learnt = text_under(np.array(row["loss"], bool), row["text"], row["starts"], row["ends"])
            rows.append(
                {
                    "conv_id": row["conv_id"],
                    "n_turns": len(turns),
                    "turns_sha256": _digest("".join(f"{role}\n{text}\n" for role, text in turns)),
                    "loss_chars": len(learnt),
                    "loss_sha256": _digest(learnt),
                    "formatted_chars": len(row["text"]),
                }
            )
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(list(zip(names, kinds))))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text, offsets and mask.

    Serves to compare them with their source: n_turns, turns_sha256 (role, line feed,
    text, line feed for each turn), loss_chars and loss_sha256 (all text that the mask
    selects) and formatted_chars.
    """
    ship_package(formatted.sparkSession)
    return formatted.mapInArrow(
        _read_back,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
