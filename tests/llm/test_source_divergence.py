"""Source comparison against a plain count of every term in every source."""

import random
import re
from collections import Counter, defaultdict

from docfold.llm.source_divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def plainly(rows, min_docs=10, top=10):
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    out = set()
    for lang in in_docs:
        kept = [t for t, n in in_docs[lang].items() if n >= min_docs]
        groups = {source: {t: c[t] for t in kept} for (l, source), c in counts.items() if l == lang}
        whole = {t: sum(g[t] for g in groups.values()) for t in kept}
        prices = lambda c: {t: 1 + 10**9 * (n + 2) // (sum(c.values()) + 2 * len(kept)) for t, n in c.items()}
        own, usual = {s: prices(c) for s, c in groups.items()}, prices(whole)
        differ = lambda p, q: (p - q) ** 2 // (p + q)
        for source, p in own.items():
            pairs = [(o, sum(differ(p[t], q[t]) for t in kept)) for o, q in own.items() if o != source]
            terms = [(t, differ(p[t], usual[t])) for t in kept if groups[source][t] and p[t] > usual[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:limit]
                out |= {(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return out


def test_equals_a_plain_count(table):
    made = random.Random(5)
    words = [f"w{chr(97 + i)}" for i in range(26)] + ["Été", "ÀB", "x1y", "naïve", "ſ", "漢字"]
    rows = [
        (" ".join(made.choices(words, range(1, len(words) + 1), k=made.randrange(0, 60))), made.choice(["en", "fr", None]), made.choice(["a", "b", "B", "é", None]))
        for _ in range(300)
    ]
    rows += [(None, "en", "silent"), ("", "xx", "only"), ("12 34", "xx", "digits"), ("word " * 50_000, "en", "a")] + [rows[0]] * 40
    docs = table([(*r, 7) for r in rows], "text string, lang string, source string, number int", 5)
    found = source_divergence(docs).select(COLUMNS).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plainly(rows)


def test_many_sources_need_several_blocks(table, monkeypatch):
    monkeypatch.setattr("docfold.llm.source_divergence.BLOCK_LEVELS", 16)
    from docfold.llm.source_divergence import compare_sources
    import numpy as np

    made = np.random.default_rng(3)
    absent = made.integers(1, 50, 12)
    term, source = np.nonzero(made.random((30, 12)) < 0.4)
    term = np.append(term, 29)
    source = np.append(source, 11)
    prices = made.integers(50, 90, len(term))
    full = np.tile(absent, (30, 1))
    full[term, source] = prices
    expected = [[sum((p - q) ** 2 // (p + q) for p, q in zip(full[:, a].tolist(), full[:, b].tolist())) for b in range(12)] for a in range(12)]
    assert compare_sources(term, source, prices, absent).tolist() == expected


def test_empty_table(table):
    assert source_divergence(table([], "text string, lang string, source string")).collect() == []
