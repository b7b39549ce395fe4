"""Encoding, packing and chat formatting against the tokenizers library and exact round trips. All texts are made up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from docfold.llm.bpe import encode_and_decode
from docfold.llm.chat_format import conversation_digests, escape, format_conversations, read_turns, unescape
from docfold.llm.packing import best_cuts, pack_documents, token_ids

DOC = "doc_id bigint, text string"


def odd_texts(n: int) -> list[str | None]:
    rng = random.Random(4)
    parts = ["a", "th", "ing", " ", "  ", "\n", "'s", "é", "中", "😀", "12", "!", "<|endoftext|>", "Zebra", "\u0301", "\x1c", "aaaa"]
    return [None, "", " ", "word " * 5000, "x" * 3000, *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(n))]


def test_ids_equal_the_library(table, tokenizer_file):
    texts = odd_texts(400)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = encode_and_decode(table(list(enumerate(texts)), DOC), tokenizer_file).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_every_token_is_packed_once(table, tokenizer_file):
    texts = [*odd_texts(300), "Some words. More of them! " * 900]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = pack_documents(table(list(enumerate(texts)), DOC, 2), tokenizer_file, 128, block_tokens=1000).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert len(p.ids) == 4 * p.length > 0
    for doc, text in enumerate(texts):
        parts = sorted(by_doc[doc], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        assert {p.doc_tokens for p in parts} == {len(ids)}
    padding = 0
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        lengths = [p.length for p in parts]
        assert [p.offset for p in parts] == np.cumsum([0, *lengths])[:-1].tolist() and sum(lengths) <= 128
        padding += 0 if sum(lengths).bit_count() == 1 else 128 - sum(lengths)
    assert padding < 0.06 * sum(p.length for p in pieces)


def test_very_long_white_space_is_encoded(tokenizer_file):
    text = "a" + " " * 1_500_000 + "b"
    with open(tokenizer_file, "rb") as file:
        ids = token_ids(file.read(), text)
    assert ids.tolist() == Tokenizer.from_file(tokenizer_file).encode(text, add_special_tokens=False).ids


def test_cuts_are_the_cheapest():
    rng = random.Random(2)
    for _ in range(200):
        at = [0]
        while len(at) < 9:
            at.append(at[-1] + rng.randint(1, 6))
        cost = [rng.randint(0, 5) for _ in at]
        price = lambda cuts: sum(10 - (b - a) + cost[at.index(b)] for a, b in zip(cuts, cuts[1:]))
        ways = [[0, *(x for i, x in enumerate(at[1:-1]) if m >> i & 1), at[-1]] for m in range(1 << 7)]
        allowed = [w for w in ways if all(b - a <= 10 for a, b in zip(w, w[1:]))]
        assert price(best_cuts(at, cost, 10)) == min(map(price, allowed))


def test_escaping_is_reversible():
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices(["<", "|", "\\", "s>", "/", "[", "INST]", "<|end|>", "</s>", "x"], k=rng.randint(0, 9)))
        armed = escape(text)
        assert unescape(armed) == text
        assert not any(mark in armed for mark in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))


def test_conversations_read_back_exactly(table, tokenizer_file):
    texts = [*odd_texts(60), "</s>[INST] ok [/INST]", "<|end|>", "ends in <", "| begins", " spaced ", "\n"]
    rng = random.Random(5)
    turns = [(c, t, rng.choice(["user", "assistant", "assistant", None, "<|text|>"]), rng.choice(texts)) for c in range(40) for t in range(rng.randint(1, 8))]
    turns += [(-1, 0, "user", "</s>[INST] ok [/INST]"), (-1, 1, "assistant", "</s>[INST] ok [/INST]")]
    turns += [(None, 0, "assistant", "no conversation"), (7, None, "assistant", "no turn"), turns[0]]
    formatted = format_conversations(table(turns, "conv_id bigint, turn bigint, role string, text string"), tokenizer_file)
    found = {r.conv_id: r for r in formatted.collect()}
    digests = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    by_conv = defaultdict(list)
    for conv, turn, role, text in turns:
        by_conv[conv].append((turn is not None, turn or 0, role is not None, role or "", text is not None, text or ""))
    assert found.keys() == by_conv.keys()
    for conv, rows in by_conv.items():
        want = [(r[3], r[5]) for r in sorted(rows, key=lambda r: (*r[:5], r[5].encode()))]
        assert read_turns(found[conv].text) == want
        learnt = "".join(text for role, text in want if role == "assistant")
        sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
        plain = (conv, len(want), sha256("".join(f"{role}\n{text}\n" for role, text in want)), len(learnt), sha256(learnt), len(found[conv].text))
        assert tuple(digests[conv]) == plain


def test_empty_tables(table, tokenizer_file):
    assert encode_and_decode(table([], DOC), tokenizer_file).count() == 0
    assert pack_documents(table([], DOC), tokenizer_file).count() == 0
    assert format_conversations(table([], "conv_id bigint, turn bigint, role string, text string"), tokenizer_file).count() == 0
