"""Find credentials in texts, also weak ones that only their surroundings give away.

Some forms speak for themselves: a value assigned to a password, an access key, a long run of hex
digits. Others, such as a user name, an address or a random-looking word, are harmless alone. They are
reported only where the parts of one credential stand together: a secret, and close to it in the same
paragraph an identifier or an endpoint it belongs to.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.llm.shipping import ship_package

Span = tuple[int, int, str]

KINDS = ["assign", "access", "hex", "identifier", "secret", "endpoint"]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_CHARS = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
NAMES = (b"passw", b"secret", b"token", b"api")  # each match of ASSIGN holds one of them

IDENTIFIER = re.compile(
    r"""\b(?:user(?:_?(?:name|id))?|login|account(?:_?id)?|client_?id|access_?key(?:_?id)?)["']?[\x20\t]*[:=][\x20\t]*["']?([A-Za-z0-9@._+-]{3,})""",
    re.I | re.A,
)
WEAK_SECRET = re.compile(
    r"""\b(?:pwd|pass|passphrase|credentials?|auth|bearer|private_?key|signature)(?:["']?[\x20\t]*[:=][\x20\t]*["']?|\x20)([A-Za-z0-9+/_.=!@#$%^&*-]{6,})""",
    re.I | re.A,
)
RANDOM_WORD = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])")
ENDPOINT = re.compile(
    r"""\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+|\b(?:host(?:_?name)?|server|endpoint)["']?[\x20\t]*[:=][\x20\t]*["']?([A-Za-z0-9._-]+(?::[0-9]+)?)|\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]+)?\b""",
    re.I | re.A,
)
PARAGRAPH_END = re.compile(r"\n[\x20\t\r]*\n")


def sure_spans(text: str) -> list[Span]:
    """Credentials that need no context: (start, end, kind), by start and then by kind."""
    lower = text.encode("utf-8", "surrogatepass").lower()
    found = []
    if any(name in lower for name in NAMES):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_CHARS]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def value_spans(pattern: re.Pattern, text: str, kind: str) -> list[Span]:
    """Where the values of a pattern are: its group, or all of a match without one."""
    return [(*m.span(m.lastindex or 0), kind) for m in pattern.finditer(text)]


def looks_random(word: str) -> bool:
    """Whether a long word mixes digits with letters of both cases, as keys do and prose doesn't."""
    return any(c.isdigit() for c in word) and any(c.islower() for c in word) and any(c.isupper() for c in word)


def apart_from(spans: list[Span], taken: list[Span]) -> list[Span]:
    """The spans, longest first where they overlap each other, that touch none of ``taken``."""
    starts, ends = [], []
    for start, end, _ in sorted(taken):  # as intervals that don't overlap
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    out, last = [], -1
    for span in sorted(spans, key=lambda s: (s[0], -s[1])):
        at = bisect_right(ends, span[0])
        if span[0] >= last and (at == len(starts) or starts[at] >= span[1]):
            out.append(span)
            last = span[1]
    return out


def near(span: Span, parts: list[Span], reach: int, ends: list[int]) -> bool:
    """Whether one of the sorted ``parts`` starts within ``reach`` characters, in the same paragraph.

    ``ends`` holds where paragraphs end, so the scope of a span is an interval between two of them.
    """
    scope = bisect_right(ends, span[0])
    low = max(span[0] - reach, ends[scope - 1] if scope else 0)
    high = min(span[1] + reach, ends[scope] if scope < len(ends) else span[1] + reach)
    return bisect_left(parts, (low,)) < bisect_left(parts, (high,))


def linked_spans(text: str, sure: list[Span], reach: int) -> list[Span]:
    """Weak candidates whose complementary parts stand close by.

    A weak secret needs an identifier or an endpoint, and these need a secret, sure or weak.
    """
    places = apart_from(value_spans(IDENTIFIER, text, "identifier") + value_spans(ENDPOINT, text, "endpoint"), sure)
    owners = sorted([s for s in sure if s[2] == "access"] + places)
    if not owners:
        return []
    weak = value_spans(WEAK_SECRET, text, "secret")
    weak += [(*m.span(), "secret") for m in RANDOM_WORD.finditer(text) if looks_random(m[0])]
    weak = apart_from(weak, sure + places)
    secrets = sorted([s for s in sure if s[2] != "access"] + weak)
    ends = [m.end() for m in PARAGRAPH_END.finditer(text)]
    return [s for s in weak if near(s, owners, reach, ends)] + [s for s in places if near(s, secrets, reach, ends)]


def find_credentials(docs: DataFrame, reach: int = 300) -> DataFrame:
    """All credentials of each document (doc_id, text), in its order of characters.

    Returns for each row: doc_id and ``spans``, an array of (start, end, kind) in code points, the end excluded. The
    kinds ``assign`` (a value given to a password, token or the like), ``access`` (an access key) and ``hex`` (a long
    run of hex digits) are always reported. ``identifier``, ``secret`` and ``endpoint`` are weak parts, reported where a
    complementary part starts within ``reach`` characters in the same paragraph.

    Null and empty texts have no spans. Repeated rows are judged each, and other columns are left out.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
        for batch in batches:
            spans = []
            for text in batch["text"].to_pylist():
                sure = sure_spans(text or "")
                spans.append([dict(zip(("start", "end", "kind"), s)) for s in in_order(sure + linked_spans(text or "", sure, reach))])
            yield pa.record_batch([batch["doc_id"], pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, spans array<struct<start:bigint,end:bigint,kind:string>>"
    )
