"""Document quality from a labelling of lines as content or boilerplate.

A linear-chain conditional random field scores each line by its shape and each step
from line to line; the most likely labelling of a document is found by the Viterbi algorithm. The share
of words in content lines decides whether the document stays. The field is trained
from documents labelled good or bad as a whole: all lines start with their
document's label, and lines of bad documents that the trained field takes for content are
relabelled before it is trained again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.llm.shipping import ship_package
from docfold.llm.words import IS_SPACE, Words, blocks

SYMBOLS = b"#*$%&|<>"
RUN_LINES = 32  # lines that training sees as one chain
# What a line looks like: a constant, then shares of characters or words between 0 and 1.
FEATURES = ["constant", "capitals", "symbols", "exclamations", "digits", "repeats", "short", "no_stop"]
MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "content_words bigint, base_failed boolean, kept boolean"
)


def _is_in(values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(values))


def _sums(flags: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many flags are set in each range."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[end] - sums[start]


@dataclass
class Lines:
    """Lines with a word of several texts: text number, word count and features."""

    text: np.ndarray
    words: np.ndarray
    features: np.ndarray


def line_features(words: Words, numbers: np.ndarray) -> Lines:
    """The lines of some texts. Shares are stretched, so that clearly odd lines come near 1."""
    data = words.data
    end = np.flatnonzero(data == 0x0A)
    start = np.concatenate([[0], end[:-1] + 1])
    first = np.searchsorted(words.start, start)
    count = np.searchsorted(words.start, end) - first
    full = count > 0
    start, end, first, count = start[full], end[full], first[full], count[full]
    size = np.maximum(end - start, 1)
    wide = np.concatenate([[0], data[:-1]]) == 0xC3  # accented letters take two bytes
    capital = (~wide & (data >= 0x41) & (data <= 0x5A)) | (wide & (data >= 0x80) & (data <= 0x9E))
    again = np.concatenate([[False], (numbers[1:] == numbers[:-1]) & (words.text[1:] == words.text[:-1])]) if len(numbers) else np.zeros(0, bool)
    last_word = words.end[first + count - 1] - 1
    shares = [
        np.ones(len(start)),
        _sums(capital, start, end) / size * 2,
        _sums(_is_in(SYMBOLS)[data], start, end) / size * 8,
        _sums(data == 0x21, start, end) / size * 10,
        _sums(_is_in(b"0123456789")[data], start, end) / size * 3,
        _sums(again, first, first + count) / count * 2,
        1 / count,
        ~_is_in(b".!?:;\"')")[data[last_word]],
    ]
    text = np.searchsorted(words.text_start, start, "right") - 1
    return Lines(text, count, np.minimum(np.stack(shares, axis=1).astype(float), 1))


@dataclass
class LineModel:
    """Scores of a line being content rather than boilerplate, and of the step between two lines.

    ``steps[i, j]`` is for label i before label j; 1 is content.
    """

    weights: np.ndarray
    steps: np.ndarray

    def label(self, features: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Viterbi decoding of the lines of several texts; True is content."""
        score = features @ self.weights
        labels = np.zeros(len(score), bool)
        steps = self.steps.tolist()
        bad = good = 0.0
        back: list[tuple[bool, bool]] = []
        ends = np.append(text[1:] != text[:-1], True) if len(text) else []
        for i, (s, is_end) in enumerate(zip(score.tolist(), ends)):
            if back:
                to_bad = (bad + steps[0][0], good + steps[1][0])
                to_good = (bad + steps[0][1], good + steps[1][1])
                back.append((to_bad[1] > to_bad[0], to_good[1] >= to_good[0]))
                bad, good = max(to_bad), max(to_good) + s
            else:
                back.append((False, False))
                bad, good = 0.0, s
            if is_end:
                now = good >= bad
                for k in range(len(back)):
                    labels[i - k] = now
                    now = back[-1 - k][now]
                back = []
        return labels


def train_lines(lines: Lines, good: np.ndarray, rounds: int = 2, steps: int = 80, rate: float = 2.0) -> LineModel:
    """Fit the field to lines whose text is good or bad, by gradient ascent on its likelihood.

    ``lines`` are short texts, or parts of longer ones; ``good`` has one value per line. Without examples of both kinds every line is content.
    """
    if not len(good) or good.all() or not good.any():
        return LineModel(np.eye(len(FEATURES))[0], np.zeros((2, 2)))
    number = np.unique(lines.text, return_inverse=True)[1]
    first = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]]))
    place = np.arange(len(number)) - first[number]
    shape = (number.max() + 1, place.max() + 1)
    x = np.zeros((*shape, len(FEATURES)))
    x[number, place] = lines.features
    real = np.zeros(shape, bool)
    real[number, place] = True
    target = np.zeros(shape, int)
    target[number, place] = good
    bad_text = real & (target == 0)
    model = LineModel(np.zeros(len(FEATURES)), np.zeros((2, 2)))
    for _ in range(rounds):
        for _ in range(steps):
            one, two = _marginals(model, x, real)
            miss = np.where(real, target - one, 0)
            model.weights += rate * (np.einsum("dl,dlf->f", miss, x) / real.sum() * 4 - 0.001 * model.weights)
            both = real[:, 1:]
            for i in (0, 1):
                for j in (0, 1):
                    seen = ((target[:, :-1] == i) & (target[:, 1:] == j) & both).sum()
                    gap = seen - two[:, :, i, j][both].sum()
                    model.steps[i, j] += rate * (gap / real.sum() - 0.001 * model.steps[i, j])
        target = np.where(bad_text, one > 0.5, target)
    return model


def _marginals(model: LineModel, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each line's chance of being content, and of each pair of labels.

    With two labels a message is one number: the log-odds of content.
    """
    (bad_bad, bad_good), (good_bad, good_good) = model.steps
    own = x @ model.weights
    ahead, behind = own.copy(), np.zeros_like(own)
    for t in range(1, own.shape[1]):
        before = ahead[:, t - 1]
        ahead[:, t] += np.logaddexp(bad_good, before + good_good) - np.logaddexp(bad_bad, before + good_bad)
    for t in range(own.shape[1] - 2, -1, -1):
        after = own[:, t + 1] + behind[:, t + 1]
        on = np.logaddexp(good_bad, after + good_good) - np.logaddexp(bad_bad, after + bad_good)
        behind[:, t] = np.where(real[:, t + 1], on, 0)
    left, right = ahead[:, :-1], (own + behind)[:, 1:]
    pairs = np.stack([np.zeros_like(left), right, left, left + right], axis=2) + model.steps.reshape(4)
    pairs = np.exp(pairs - pairs.max(axis=2, keepdims=True))
    pairs /= pairs.sum(axis=2, keepdims=True)
    return 1 / (1 + np.exp(-ahead - behind)), pairs.reshape(*left.shape, 2, 2)


def repeated_words(words: Words, numbers: np.ndarray, size: int = 3) -> np.ndarray:
    """Which words lie in a window of ``size`` words that occurs twice or more in its text.

    Windows are numbered word by word, so equal numbers mean equal words in the same text.
    """
    at = words.windows(size)
    keys = words.text[at]
    for k in range(size):
        keys = keys * (numbers.max(initial=0) + 1) + numbers[at + k]
        if k + 1 < size:
            keys = np.unique(keys, return_inverse=True)[1]
    order = np.argsort(keys)
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1], [False]])
    twice = at[order[same[1:] | same[:-1]]]
    covered = np.zeros(len(numbers), bool)
    for k in range(size):
        covered[twice + k] = True
    return covered


def repeated_lines(text: bytes) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def measure(texts: list[bytes], model: LineModel, content_share: float) -> pd.DataFrame:
    """All measures of some texts, a row for each."""
    words = Words(texts)
    numbers = words.numbers()
    data, count = words.data, words.count
    start = words.text_start
    end = np.append(start[1:], len(data)) - 1
    lines = line_features(words, numbers)
    content = model.label(lines.features, lines.text)
    good = np.bincount(lines.text, weights=lines.words * content, minlength=len(texts)).astype(np.int64)
    again = np.bincount(words.text, weights=repeated_words(words, numbers), minlength=len(texts)).astype(np.int64)
    failed = (count < 50) | (100 * again > 50 * count)
    return pd.DataFrame(
        {
            "n_words": count,
            "word_chars": _sums(~IS_SPACE[data] & ((data & 0xC0) != 0x80), start, end),
            "n_symbols": _sums(_is_in(SYMBOLS)[data], start, end),
            "n_dup_lines": [repeated_lines(t) for t in texts],
            "n_repeat_words": again,
            "content_words": good,
            "base_failed": failed,
            "kept": ~failed & (good >= content_share * count),
        }
    )


def line_quality(text: Column, model: LineModel, content_share: float = 0.5) -> Column:
    """Measures of a text and whether it is worth keeping, as a struct.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines equal to an
    earlier one), n_repeat_words (words in three-word windows that occur more than once),
    content_words (words in lines labelled content), base_failed (under 50 words, or over half
    of them repeated) and kept (not failed, and at least ``content_share`` of the words are content). A
    null or empty text has no words, so it fails.
    """

    @F.pandas_udf(MEASURES)
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(t or "").encode("utf-8", "replace") for t in batch]
            parts = [measure(texts[a:b], model, content_share) for a, b in blocks(texts)]
            yield pd.concat(parts, ignore_index=True) if parts else measure([], model, content_share)

    return of_texts(text)


def _sample_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, text, good in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "good"))):
            words = Words([(text or "").encode("utf-8", "replace")])
            lines = line_features(words, words.numbers())
            runs = [lines.features[at : at + RUN_LINES] for at in range(0, len(lines.words), RUN_LINES)]
            if runs:
                yield pa.RecordBatch.from_pylist([{"doc_id": doc, "run": i, "good": good, "features": r.tobytes()} for i, r in enumerate(runs)])


def fit_line_model(docs: DataFrame, labels: DataFrame, max_docs: int = 1500, max_runs: int = 3000) -> LineModel:
    """Train the line model from documents labelled by ``quality`` (1 good, 0 bad).

    Learns from at most ``max_docs`` labelled documents, cut into runs of 32 lines of which at most ``max_runs``
    from anywhere in them reach Spark's driver, the same ones every time. Without labels every line counts as content.
    """
    ship_package(docs.sparkSession)
    chosen = (
        labels.where("quality is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    runs = sample.mapInArrow(_sample_lines, "doc_id bigint, run bigint, good boolean, features binary")
    rows = runs.orderBy(F.xxhash64("doc_id", "run"), "doc_id", "run", "features").limit(max_runs).collect()
    features = [np.frombuffer(r.features).reshape(-1, len(FEATURES)) for r in rows]
    sizes = [len(f) for f in features]
    empty = np.zeros((0, len(FEATURES)))
    lines = Lines(np.repeat(np.arange(len(rows)), sizes), np.zeros(sum(sizes), int), np.concatenate([empty, *features]))
    return train_lines(lines, np.repeat([r.good for r in rows], sizes).astype(bool))
