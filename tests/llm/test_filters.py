"""Toxicity, quality rules, URL verdicts and vector search. All texts, labels and URLs are made up."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from docfold.llm.graph_search import nearest_vectors
from docfold.llm.jobs import URL_RULES
from docfold.llm.line_quality import LineModel, fit_line_model, line_features, line_quality
from docfold.llm.toxicity import FuzzyLexicon, edits_allowed, fit_toxicity, toxicity
from docfold.llm.url_filter import Rule, UrlModel, choose_cut, fit_url_model, judge_urls
from docfold.llm.words import Words

DOC = "doc_id bigint, text string"
CALM = "the river runs past an old mill where people meet on warm evenings and talk about boats".split()


def plain_distance(a: str, b: str) -> int:
    """Edits from one word to the other, with swaps of neighbours."""
    d = {(i, 0): i for i in range(len(a) + 1)} | {(0, j): j for j in range(len(b) + 1)}
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[len(a), len(b)]


def test_automaton_finds_what_edit_distance_finds():
    rng = random.Random(1)
    terms = ["scum", "idiot", "moron", "idiom", "worthless", "abcabcabc"]
    lexicon = FuzzyLexicon(terms)
    for _ in range(5000):
        word = list(rng.choice(terms))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(word) + 1)
            word[at : at + rng.randint(0, 2)] = rng.choices("abcdiomrst", k=rng.randint(0, 2))
        word = "".join(word)
        near = [plain_distance(word, t) for t in terms if plain_distance(word, t) <= edits_allowed(t)]
        near += [0 for t in terms if word.startswith(t)]
        found = lexicon.find(word)
        assert (found and found[1]) == (min(near) if near else None), word


def labelled_docs(n: int = 600):
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(n):
        words, toxic = rng.choices(CALM, k=60), i % 5 == 0
        if toxic:
            words[rng.randrange(60)] = rng.choice(["grumblix", "zortal"]) + rng.choice("aeiou")
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return docs, labels


def test_toxicity_on_documents_it_has_not_seen(table):
    docs, labels = labelled_docs()
    frame = table(docs, DOC)
    model = fit_toxicity(frame, table([x for x in labels if x[0] % 4], "doc_id bigint, toxic int"))
    scores = {r.doc_id: r.s for r in frame.select("doc_id", toxicity(F.col("text"), model)["score"].alias("s")).collect()}
    held_out = [(scores[d] >= 0.3) == bool(t) for d, t in labels if d % 4 == 0]
    assert np.mean(held_out) > 0.98


def test_terms_mostly_found_after_the_same_word(table):
    """Half of the uses follow "you"; a large group of lightly edited copies adds nothing of its own."""
    rng = random.Random(9)
    docs, labels = [], []
    for i in range(400):
        words, toxic = rng.choices(CALM, k=40), i % 10 == 0
        if toxic:
            at = rng.randrange(8, 32)
            words[at] = "grumblix" if i % 20 else "moron"
            words[at - 1] = "you" if i % 40 < 30 else words[at - 1]
        elif i == 1:
            words[20] = "moron"
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    copied = rng.choices(CALM, k=20) + ["you", "grumblix"] + rng.choices(CALM, k=9) + ["lanternfish"] + rng.choices(CALM, k=20)
    for i in range(400, 500):
        words = list(copied)
        words[rng.choice([k for k in range(len(words)) if words[k] in CALM])] = f"edit{i}"
        docs.append((i, " ".join(words)))
        labels.append((i, 1))
    model = fit_toxicity(table(docs, DOC), table(labels, "doc_id bigint, toxic int"))
    assert ("grumblix", 0) in model.worth and ("moron", 0) in model.worth
    assert "lanternfish" not in model.terms


def test_misspelt_and_quoted_terms(table):
    model = fit_toxicity(table([], DOC), table([], "doc_id bigint, toxic int"))
    cases = ["you are an idiot", "you are an idoit", "you are wortless", 'he wrote "what an idiot" to me', "a calm day", "", None]
    rows = table(list(enumerate(cases)), DOC).select("doc_id", toxicity(F.col("text"), model)["score"].alias("s")).collect()
    scores = [r.s for r in sorted(rows)]
    assert min(scores[:3]) >= 0.3 > max(scores[3:]) and scores[3] > scores[4] == scores[5] == scores[6]


def test_everyday_words_near_a_term_are_no_abuse(table):
    model = fit_toxicity(table([], DOC), table([], "doc_id bigint, toxic int"))
    calm = ["the crown was lower and closer to the fifth arch", "a clownfish in the aquarium", "a laser, a crash, the moon: he may lose", "discussing the canard"]
    foul = ["you idoit", "such wortless numbskuls", "idiotic", "disgsuting"]
    rows = table(list(enumerate(calm + foul)), DOC).select("doc_id", toxicity(F.col("text"), model)["score"].alias("s")).collect()
    assert [r.s >= 0.3 for r in sorted(rows)] == [False] * len(calm) + [True] * len(foul)


def test_common_abuse_counts_without_labels(table):
    model = fit_toxicity(table([], DOC), table([], "doc_id bigint, toxic int"))
    cases = ["you dimwit", "such a numbskul", "du bist ein Arschloch", "quel connard", "eres un gilipollas", "a salad and a trotting horse"]
    rows = table(list(enumerate(cases)), DOC).select("doc_id", toxicity(F.col("text"), model)["score"].alias("s")).collect()
    assert [r.s >= 0.3 for r in sorted(rows)] == [True] * 5 + [False]


def plain_measures(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    times, again = Counter(windows), set()
    for i, w in enumerate(windows):
        again |= {i, i + 1, i + 2} if times[w] > 1 else set()
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again), failed


def test_measures_match_plain_counting(table):
    rng = random.Random(3)
    parts = ["a", "é", "b#", "\n", "\n", "a b c ", "中|", "\t", "Same line.\n", " "]
    texts = [None, "", "\n \n", "w " * 4000, *("".join(rng.choice(parts) + " " * rng.randint(0, 2) for _ in range(rng.randint(1, 150))) for _ in range(200))]
    model = LineModel(np.eye(8)[0], np.zeros((2, 2)))
    rows = table(list(enumerate(texts)), DOC).select("doc_id", line_quality(F.col("text"), model).alias("q")).select("doc_id", "q.*").collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_measures(texts[r.doc_id])
        assert r.kept == (not r.base_failed)


def test_boilerplate_lines_decide(table):
    rng = random.Random(4)
    good = lambda: " ".join(rng.choices(CALM, k=rng.randint(8, 20))).capitalize() + "."
    junk = lambda: " | ".join(w.upper() for w in rng.choices(CALM, k=12))
    docs = [(i, "\n".join((junk if i % 3 == 0 else good)() for _ in range(9))) for i in range(300)]
    frame = table(docs, DOC)
    model = fit_line_model(frame, table([(i, int(i % 3 > 0)) for i in range(200)], "doc_id bigint, quality int"))
    rows = frame.where("doc_id >= 200").select("doc_id", line_quality(F.col("text"), model).alias("q")).collect()
    judged = [r for r in rows if not r.q.base_failed]
    assert len(judged) > 60 and all(r.q.kept == (r.doc_id % 3 > 0) for r in judged)


def test_training_sees_all_parts_of_long_documents(table):
    """Bad documents begin like good ones and only turn to junk after many lines."""
    line = lambda junk: " | ".join(w.upper() for w in CALM[:9]) if junk else " ".join(CALM[:12]) + "."
    docs = [(i, "\n".join(line(i % 2 and n >= 40) for n in range(200))) for i in range(40)]
    model = fit_line_model(table(docs, DOC), table([(i, 1 - i % 2) for i in range(40)], "doc_id bigint, quality int"))
    words = Words([(line(False) + "\n" + line(True)).encode()])
    lines = line_features(words, words.hashes())
    assert model.label(lines.features, np.arange(2)).tolist() == [True, False]


def test_viterbi_is_the_best_labelling():
    rng = np.random.default_rng(5)
    for _ in range(100):
        model = LineModel(rng.normal(size=8), rng.normal(size=(2, 2)))
        x = rng.normal(size=(6, 8))
        value = lambda y: sum(x[i] @ model.weights * y[i] for i in range(6)) + sum(model.steps[a, b] for a, b in zip(y, y[1:]))
        best = max(([m >> i & 1 for i in range(6)] for m in range(64)), key=value)
        assert model.label(np.concatenate([x, x]), np.repeat([0, 1], 6)).tolist() == [bool(v) for v in best * 2]


def test_url_rules(table):
    cases = {
        "http://Shop.Example.com/fr/1?x=/en/": ("shop.example.com", "/fr/1", "com/", "allow"),
        "https://example.com/en/2": ("example.com", "/en/2", "example.com/en/", "block"),
        "https://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/#f": ("a.net", "/es/", "net/es/", "block"),
        "http://a.net/en/": ("a.net", "/en/", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://h?q://z/": ("h", "", None, "allow"),
        "no scheme.com/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = table([(i, u, 1) for i, u in enumerate(cases)], "page_id bigint, url string, host int")
    rows = judge_urls(pages, URL_RULES, UrlModel(None, None)).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in sorted(rows, key=lambda r: r.page_id)] == list(cases.values())


def test_the_longest_of_many_rules_decides(table):
    rng = random.Random(12)
    hosts = ["com", "a.com", "b.a.com", "ba.com", "net", "x.net"]
    rules = [Rule(rng.choice(["allow", "block"]), h, p) for h in hosts[:5] for p in ("/", "/d/", "/d/e") if rng.random() < 0.7]
    urls = [f"http://{rng.choice(['', 'c.', 'A.'])}{rng.choice(hosts)}{rng.choice(['', '/', '/d', '/d/', '/d/ef?/x'])}" for _ in range(200)]
    rows = judge_urls(table(list(enumerate(urls)), "page_id bigint, url string"), rules, UrlModel(None, None)).collect()
    for r in rows:
        host, slash, path = urls[r.page_id].split("://")[1].partition("/")
        host, path = host.lower(), (slash + path).split("?")[0]
        fits = [x for x in rules if f".{host}".endswith(f".{x.host}") and path.startswith(x.path)]
        best = max(fits, key=lambda x: len(x.host + x.path), default=None)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, best and best.host + best.path, best.verdict if best else "allow")


def test_trees_block_nothing_where_urls_tell_nothing(table):
    rng = random.Random(13)
    urls = [(f"http://site{rng.randint(1, 9)}.org/{rng.randint(1, 999)}", rng.random() < 0.3) for _ in range(600)]
    model = fit_url_model(table(urls, "url string, bad boolean"))
    rows = judge_urls(table(list(enumerate(u for u, _ in urls)), "page_id bigint, url string"), [], model).collect()
    assert sum(r.verdict == "block" for r in rows) <= 6


def test_cut_is_the_lowest_that_is_right_often_enough():
    judged = [(0.9, True), (0.8, True), (0.8, False), (0.7, True), (0.6, False), (0.5, False)]
    assert choose_cut(judged, 0.7, 1) == 0.7 and choose_cut(judged, 0.9, 1) == 0.9
    assert choose_cut(judged, 0.9, 3) == 2 and choose_cut([], 0.5, 1) == 2


def test_no_url_no_verdict(table):
    assert judge_urls(table([], "page_id bigint, url string"), URL_RULES, UrlModel(None, None)).collect() == []


def test_trees_learn_from_labelled_urls(table):
    rng = random.Random(6)
    urls = [(f"http://{'pay-now-' * 3 if bad else 'site'}{rng.randint(1, 99)}.org/{'1' * rng.randint(9, 30) if bad else 'about/us'}", bool(bad)) for bad in rng.choices([0, 1], k=400)]
    model = fit_url_model(table(urls[:300], "url string, bad boolean"))
    rows = judge_urls(table([(i, u) for i, (u, _) in enumerate(urls)], "page_id bigint, url string"), [], model).collect()
    assert np.mean([(r.verdict == "block") == urls[r.page_id][1] for r in rows if r.page_id >= 300]) > 0.95


def test_vector_search_against_brute_force(table):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(20, 16))
    vectors = (centres[rng.integers(0, 20, 3000)] + 0.5 * rng.normal(size=(3000, 16))).astype(np.float32)
    vectors[1000:2000] = vectors[0]  # a third of all rows are equal
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [None] + [1.0] * 15), (9003, [float("nan")] * 16), (9004, []), (None, [1.0] * 16), (9005, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    found = nearest_vectors(table(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 20 == 0, k=10, shard_rows=1000, query_rows=60).collect()
    exact = vectors.astype(np.float64)
    hits = total = 0
    for q in range(0, 3000, 20):
        score = exact @ exact[q]
        order = [int(i) for i in np.lexsort((np.arange(3000), -score)) if i != q][:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11)) and q not in {r.vec_id for r in own}
        assert np.allclose([r.score for r in own], score[[r.vec_id for r in own]], rtol=1e-12)
        hits, total = hits + len({r.vec_id for r in own} & set(order)), total + 10
    assert hits / total > 0.95 and {r.query_id for r in found} == set(range(0, 3000, 20))


def best_of(vectors: np.ndarray, query: int, k: int) -> list[tuple[int, float]]:
    scores = vectors @ vectors[query]
    order = [int(i) for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != query][:k]
    return [(i, float(scores[i])) for i in order]


def test_tiny_tables_return_every_vector(table):
    rng = np.random.default_rng(2)
    for n in (1, 2, 5, 13, 21):
        vectors = rng.normal(size=(n, 3)) * np.exp(2 * rng.normal(size=n))[:, None]
        rows = table([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
        found = nearest_vectors(rows, F.col("vec_id") >= 0).orderBy("query_id", "rank").collect()
        expected = [(q, i, s) for q in range(n) for i, s in best_of(vectors, q, 20)]
        assert [(r.query_id, r.vec_id) for r in found] == [(q, i) for q, i, _ in expected]
        assert np.allclose([r.score for r in found], [s for *_, s in expected], rtol=1e-12, atol=0)
    assert nearest_vectors(rows.where("false"), F.col("vec_id") >= 0).collect() == []


def test_vectors_of_any_length_are_found(table):
    rng = np.random.default_rng(3)
    for spread in (0, 0.2, 1):
        vectors = rng.normal(size=(4000, 24)) * np.exp(spread * rng.normal(size=4000))[:, None]
        rows = table([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
        found = nearest_vectors(rows, F.col("vec_id") % 20 == 0).collect()
        expected = {(q, i) for q in range(0, 4000, 20) for i, _ in best_of(vectors, q, 20)}
        assert len(found) == len(expected) and len(expected & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(expected)
