"""Repeated passages and near copies against plain brute force. All texts are made up."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from corpus_pipeline import drop_near_copies
from docfold.llm.components import connected_components
from docfold.llm.line_quality import repeated_words
from docfold.llm.simhash import close_pairs, near_duplicates, near_fingerprints
from docfold.llm.substring_dedup import remove_repeated_passages
from docfold.llm.words import Words

DOC = "doc_id bigint, text string"


def made_up_docs(seed: int) -> list[tuple[int | None, str | None]]:
    rng = random.Random(seed)
    words = ["Ab", "b", "c,", "d.", "é", "\u00a0x", "f"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "  ", "\n", "\t"]) for _ in range(n))
    shared = [text(20) for _ in range(5)]
    docs = [(i, text(rng.randint(0, 40)) + rng.choice(shared) + text(rng.randint(0, 9))) for i in range(60)]
    hot = text(200)
    docs += [(100 + i, hot) for i in range(40)] + [(200 + i, text(1) + hot + text(1)) for i in range(20)]
    return docs + [(300, None), (301, ""), (302, " \n"), (None, hot), (303, "z " * 3000), (5, docs[5][1]), (305, "one two")]


def brute_force_passages(docs, size):
    first = {}
    for doc, text in docs:
        words = (text or "").encode().split()
        for k in range(len(words) - size + 1 if doc is not None else 0):
            window = b" ".join(words[k : k + size])
            first[window] = min(first.get(window, doc), doc)
    for doc, text in docs:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - size + 1):
            earliest = first.get(b" ".join(words[k : k + size]))
            if earliest is not None and (doc is None or earliest < doc):
                gone[k : k + size] = [True] * size
        left = b" ".join(w for w, g in zip(words, gone) if not g)
        yield doc, len(words), sum(gone), hashlib.sha256(left).hexdigest(), left.decode().split(" ") if left else []


@pytest.mark.parametrize("size, anchor", [(13, 6), (5, 5), (4, 1)])
def test_passages_match_brute_force(table, size, anchor):
    docs = made_up_docs(size)
    rows = remove_repeated_passages(table(docs, DOC), size, anchor, groups=5).collect()
    found = [(r.doc_id, r.n_words, r.n_removed, r.kept_sha256, [w.decode() for w in r.kept_text.encode().split()]) for r in rows]
    assert sorted(map(repr, found)) == sorted(map(repr, brute_force_passages(docs, size)))


def test_passages_keep_other_columns_and_name_sources(table):
    passage = " ".join(f"w{i}" for i in range(15))
    docs = table([(1, passage, "x", 1), (2, f"before  {passage}\nafter", None, 2)], "doc_id bigint, text string, other string, part int")
    first, second = sorted(remove_repeated_passages(docs, groups=3).collect())
    assert first.kept_text == passage and first.spans == []
    assert second.kept_text.split() == ["before", "after"] and second.other.asDict() == {"other": None, "part": 2}
    assert [s.asDict() for s in second.spans] == [{"start": 1, "length": 15, "source": 1}]


def test_empty_tables(table):
    assert remove_repeated_passages(table([], DOC)).count() == 0
    assert near_duplicates(table([], DOC)).count() == 0


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids, prints, bits):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i, p in zip(ids, prints):
            least = min(group[j] for j, q in zip(ids, prints) if (p ^ q).bit_count() <= bits)
            changed |= least < group[i]
            group[i] = min(least, group[i])
    return group


def test_near_copies_match_brute_force(table):
    docs = [(d, t) for d, t in made_up_docs(3) if d is not None]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(table(docs, DOC)).collect()}
    ids, prints = [d for d, _ in docs], [plain_fingerprint(t) for _, t in docs]
    groups = plain_groups(ids, prints, 2)
    assert found == {d: (f"{p:016x}", groups[d]) for d, p in zip(ids, prints)}


def test_rows_go_only_as_near_copies(spark, table):
    rng = random.Random(4)
    a, b, c, d, e = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(5))
    docs = [(7, a), (7, b), (3, b), (7, a), (None, c), (None, c), (None, d), (None, a), (9, e), (8, e)]
    kept = drop_near_copies(spark, table(docs, DOC), "").collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [(7, a), (3, b), (None, c), (None, d), (8, e)]))


def test_single_rows_match_the_groups(spark, table):
    docs = [(d, t) for d, t in dict(made_up_docs(3)).items() if d is not None]
    firsts = {r.component_id for r in near_duplicates(table(docs, DOC)).collect()}
    assert sorted(r.doc_id for r in drop_near_copies(spark, table(docs, DOC), "").collect()) == sorted(firsts)


def test_trie_walk_finds_every_close_pair():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    flips = np.bitwise_or(np.uint64(1) << rng.integers(0, 64, 900, dtype=np.uint64), np.uint64(1) << rng.integers(0, 64, 900, dtype=np.uint64))
    prints = np.sort(np.concatenate([rng.choice(centres, 900) ^ flips, rng.integers(0, 2**63, 500, dtype=np.uint64)]))
    left, right = prints[::2], prints[1::2]
    for bits in (0, 2, 4):
        found = {(int(a), int(b)) for x, y in close_pairs(left, right, bits, leaf=4) for a, b in zip(x, y)}
        near = np.bitwise_count(left[:, None] ^ right[None]) <= bits
        assert found == set(zip(*map(np.ndarray.tolist, np.nonzero(near))))


def test_links_are_the_same_however_deep_the_work_is_dealt(table):
    rng = random.Random(8)
    prints = {rng.getrandbits(62) for _ in range(60)}
    prints |= {p ^ 1 << rng.randrange(62) ^ 1 << rng.randrange(62) for p in prints for _ in range(8)}
    frame = table(list(zip(sorted(prints), range(len(prints)))), "print bigint, first_doc bigint")
    shallow, deep = (set(connected_components(near_fingerprints(frame, 2, n)).collect()) for n in (1 << 16, 1))
    assert shallow == deep and len(shallow) > 400


def test_components_of_long_chains_and_hubs(table):
    chain = [(i, i + 1) for i in range(1, 40)]
    hub = [(100, i) for i in range(101, 180)] + [(179, 99), (300, 300)]
    found = dict(map(tuple, connected_components(table(chain + hub + chain[:5], "a bigint, b bigint")).collect()))
    assert found == {i: 1 for i in range(1, 41)} | {i: 99 for i in range(99, 180)}


def test_words_that_many_hashes_confuse_stay_apart(table):
    """Two texts that differ only in a word whose letters follow the Thue-Morse sequence, which defeats sums of powers modulo 2^64."""
    word = "".join("ab"[n.bit_count() % 2] for n in range(1024))
    other = word.translate(str.maketrans("ab", "ba"))
    texts = [" ".join([*"one two three four five six".split(), w, *"seven eight nine ten eleven twelve".split()]) for w in (word, other)]
    rows = remove_repeated_passages(table(list(enumerate(texts)), DOC), groups=2).collect()
    assert [r.n_removed for r in rows] == [0, 0]
    words = Words([f"x y {word} x y {other}".encode()])
    assert not repeated_words(words, words.numbers()).any()
