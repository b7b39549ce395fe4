"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

from docfold.llm.lexical_search import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plainly(docs, items, top=10):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(1 for _, d in held if d)
    n_terms = sum(d.total() for _, d in held)
    in_docs = Counter(t for _, d in held for t in d)
    out = []
    for item, text in items:
        scores = []
        for doc, found in held:
            if found and doc is not None:
                m = 10 + 90 * found.total() * n_docs // n_terms
                weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * in_docs[t] + 1)))
                score = sum(weight(t) * (10**9 * found[t] // (1000 * found[t] + 8 * m)) for t in set(terms(text)) if found[t])
                if score > 0:
                    scores.append((-score, doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=repr)


def sample(seed, n_docs):
    made = random.Random(seed)
    words = [f"t{i}" for i in range(80)] + ["Été", "x-y", "漢字", "A_b", "naïve"]
    text = lambda most: " ".join(made.choices(words, [1 / (i + 1) for i in range(len(words))], k=made.randrange(0, most)))
    docs = [(i, text(made.choice([5, 40, 400]))) for i in range(n_docs)]
    return docs, [(i, text(30)) for i in range(12)]


def test_equals_scoring_all_documents(table):
    docs, items = sample(1, 600)
    docs += [(10_000 + i, docs[7][1]) for i in range(50)]  # copies tie and go by id
    docs += [(20_000, None), (20_001, ""), (20_002, "t1 " * 100_000), (None, "t3 t4 t5"), docs[3]]
    items += [(50, None), (51, ""), (52, "unheard of"), (None, "t70 t71"), items[0]]
    found = lexical_search(table(docs, "doc_id bigint, text string", 4), table(items, "item_id bigint, text string", 2))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == plainly(docs, items)


def test_queries_in_several_blocks(table, monkeypatch):
    monkeypatch.setattr("docfold.llm.lexical_search.BLOCK_QUERY_BYTES", 100)
    docs, items = sample(2, 100)
    items.append(items[0])
    found = lexical_search(table(docs, "doc_id bigint, text string"), table(items, "item_id bigint, text string", 1), top=3)
    assert sorted(map(tuple, found.collect()), key=repr) == plainly(docs, items, 3)


def test_fewer_documents_than_asked_and_empty_tables(table):
    docs, items = table([(1, "a b"), (2, "c")], "doc_id bigint, text string"), table([(9, "A c")], "item_id bigint, text string")
    assert {r["doc_id"] for r in lexical_search(docs, items).collect()} == {1, 2}
    assert lexical_search(docs.where("false"), items).collect() == []
    assert lexical_search(docs, items.where("false")).collect() == []
