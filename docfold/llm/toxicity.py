"""Toxic documents by a lexicon that also catches misspelled terms.

The lexicon is a trie, and a Levenshtein automaton runs over it: a state holds all
trie nodes that the letters read so far can stand for, with the edits each took.
States are made when first needed, so a word costs one step per letter. What a hit
is worth depends on the term, on its edits and on its context: a term inside
quotation marks or after a reporting word counts less than one used outright.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.llm.shipping import ship_package

# Terms of abuse that count before any label is seen, in English, German, French and Spanish.
# Terms that one slip turns into an everyday word, such as the French "salaud" into "salad", are left to the labels.
KNOWN_TERMS = [
    "bastard", "clown", "disgusting", "filth", "idiot", "imbecile", "loser", "moron", "pathetic",
    "scum", "stupid", "trash", "vermin", "worthless",
    "asshole", "dickhead", "dimwit", "douchebag", "dumbass", "halfwit", "jackass", "lowlife", "motherfucker", "nitwit",
    "numbskull", "shithead", "sleazebag",
    "abschaum", "arschloch", "drecksau", "dummkopf", "hurensohn", "schwachkopf", "vollidiot", "vollpfosten",
    "abruti", "connard", "connasse", "enculé",
    "estúpido", "gilipollas", "hijoputa", "imbécil", "malnacido", "pendejo",
]
# Words that report what somebody else said.
REPORTING = {"called", "calling", "insult", "quote", "quoted", "reported", "said", "says", "term", "word", "wrote"}
OPENING, CLOSING = "\"'“‘«„‚‹", "\"'”’»“‘›"
LETTERS = regex.compile(r"\p{L}+")
WINDOW = 6  # words looked at on either side of a hit
QUOTED = 0.25  # what a quoted or reported hit is worth of a direct one
UNLIKE = 3  # instead of the edits: near a term, but as likely a word of its own, as "crown" and "clown"
Hit = tuple[str, int]


def edits_allowed(term: str) -> int:
    """Short terms must match exactly; one edit from five letters on, two from nine."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


def is_slip(word: str, term: str) -> bool:
    """Whether a word looks like a term typed badly: letters swapped or, in long terms, left out or added, but none replaced.

    Slips seldom touch the first letter. Replacing a letter, or dropping one of few, often gives an everyday word.
    """
    more, fewer = Counter(word) - Counter(term), Counter(term) - Counter(word)
    return word[0] == term[0] and not (more and fewer) and (len(word) == len(term) or len(term) >= 7)


class FuzzyLexicon:
    """Finds the lexicon term that a word begins with, or that it misspells.

    An edit is a letter added, left out, replaced, or swapped with the next one.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.budget = [0]
        for term in terms:
            node = 0
            for letter in term:
                self.budget[node] = max(self.budget[node], edits_allowed(term))
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.budget.append(0)
                node = self.children[node][letter]
            self.term[node] = term
            self.budget[node] = max(self.budget[node], edits_allowed(term))
        self.alphabet = {letter for node in self.children for letter in node}
        self.states: dict[frozenset, int] = {}
        self.steps: list[dict[str, int]] = []
        self.exact: list[str | None] = []
        self.final: list[Hit | None] = []
        self.members: list[frozenset] = []
        self.start = self._state({(0, 0, "")})

    def _state(self, items: set[tuple[int, int, str]]) -> int:
        """The number of a state: (node, edits so far, letter still due from a swap)."""
        todo = list(items)
        while todo:  # a letter left out moves on without reading
            node, edits, due = todo.pop()
            if not due and edits < self.budget[node]:
                for child in self.children[node].values():
                    if (item := (child, edits + 1, "")) not in items:
                        items.add(item)
                        todo.append(item)
        key = frozenset(x for x in items if x[1] <= self.budget[x[0]])
        if key not in self.states:
            self.states[key] = len(self.steps)
            hits = sorted((e, self.term[n]) for n, e, due in key if self.term[n] and not due and e <= edits_allowed(self.term[n]))
            self.steps.append({})
            self.members.append(key)
            self.exact.append(next((t for e, t in hits if e == 0), None))
            self.final.append((hits[0][1], hits[0][0]) if hits else None)
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits, due in self.members[state]:
            if due:
                if due == letter:
                    after.add((node, edits, ""))
                continue
            children = self.children[node]
            if letter in children:
                after.add((children[letter], edits, ""))
            if edits < self.budget[node]:
                after.add((node, edits + 1, ""))
                for other, child in children.items():
                    after.add((child, edits + 1, ""))
                    if other != letter and letter in self.children[child]:
                        after.add((self.children[child][letter], edits + 1, other))
        return self._state(after)

    def find(self, word: str) -> Hit | None:
        """The term and its number of edits; an exact term may be followed by more letters."""
        state, longest = self.start, None
        for letter in word:
            letter = letter if letter in self.alphabet else "?"
            after = self.steps[state].get(letter)
            if after is None:
                after = self.steps[state][letter] = self._step(state, letter)
            state = after
            if self.exact[state]:
                longest = (self.exact[state], 0)
            if not self.members[state]:
                return longest
        return longest or self.final[state]


class SeenWords(dict):
    """Hits of strings between spaces, of which a bounded number is remembered."""

    def __init__(self, lexicon: FuzzyLexicon, limit: int = 500_000):
        super().__init__()
        self.lexicon, self.limit = lexicon, limit

    def __missing__(self, chunk: str) -> Hit | None:
        if len(self) >= self.limit:
            self.clear()
        hits = [(h[0], self.kind(w, *h)) for w in LETTERS.findall(chunk) if (h := self.lexicon.find(w))]
        self[chunk] = min(hits, key=lambda h: h[1], default=None)
        return self[chunk]

    def kind(self, word: str, term: str, edits: int) -> int:
        """The number of edits, or UNLIKE. A known term with a long ending, as in "clownfish", is another word too."""
        if edits:
            return edits if is_slip(word, term) else UNLIKE
        return UNLIKE if term in KNOWN_TERMS and len(word) > len(term) + 3 else 0


def is_quoted(words: list[str], at: int) -> bool:
    """Whether a word stands in quotation marks or shortly after a reporting word."""
    before, after = words[max(0, at - WINDOW) : at + 1], words[at : at + WINDOW + 1]
    if any(w.strip(".,:;\"'") in REPORTING for w in before[-4:-1]):
        return True
    opened = any(w[0] in OPENING for w in before)
    closed = any(w.rstrip(".,;:!?")[-1:] in set(CLOSING) for w in after)
    return opened and closed


def surroundings(words: list[str], at: int) -> tuple[str, str]:
    """Digests of the words before and after a word; equal ones tell copies of a passage.

    A side cut short by the start or end of the text says too little alone and takes in the other.
    """
    before, after = words[max(0, at - WINDOW) : at], words[at + 1 : at + 1 + WINDOW]
    whole = [*before, "", *after]
    sides = (side if len(side) == WINDOW else whole for side in (before, after))
    left, right = (xxhash.xxh64_hexdigest(" ".join(side).encode("utf-8", "replace")) for side in sides)
    return left, right


def find_hits(text: str | None, seen: SeenWords) -> dict[Hit, bool]:
    """The kinds of hits in a text, and whether each is only quoted."""
    words = (text or "").lower().split()
    hits: dict[Hit, bool] = {}
    for at, hit in enumerate(map(seen.__getitem__, words)):
        if hit and hits.get(hit, True):
            hits[hit] = is_quoted(words, at)
    return hits


@dataclass
class ToxicityModel:
    """What each kind of hit is worth: the chance that a document with it is toxic.

    ``rest`` is that chance without any hit. Kinds that say little are left out.
    """

    worth: dict[Hit, float]
    terms: list[str]
    rest: float = 0.01

    def score(self, hits: dict[Hit, bool]) -> float:
        clean, quoted = 1 - self.rest, 0.0
        for hit, is_quote in hits.items():
            if is_quote:
                quoted = max(quoted, self.worth.get(hit, 0) * QUOTED)
            else:
                clean *= 1 - self.worth.get(hit, 0)
        return 1 - clean * (1 - quoted)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """How likely a text is toxic, from 0 to 1, and the lexicon terms found in it.

    A struct of score and terms. Null and empty texts get the score of texts without any term.
    """

    @F.pandas_udf("score double, terms array<string>")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        seen = SeenWords(FuzzyLexicon(model.terms))
        for batch in batches:
            hits = [find_hits(t, seen) for t in batch]
            terms = [sorted({t for t, e in h if (t, e) in model.worth}) for h in hits]
            yield pd.DataFrame({"score": [model.score(h) for h in hits], "terms": terms})

    return of_texts(text)


def learn_terms(sample: DataFrame) -> list[str]:
    """Words and stems that mark toxic documents of the sample (text, toxic).

    Only candidates: a long document alone can make a rare word look suspicious. Each is in at least four toxic
    documents of the sample, whose bounded size bounds what comes back.
    """
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    before, after = F.concat(F.array(F.lit("")), words), F.slice(words, 2, F.size(words))
    places = F.arrays_zip(words.alias("word"), before.alias("before"), after.alias("after"))
    seen = sample.select("toxic", F.explode(places).alias("w")).select("toxic", "w.word", "w.before", "w.after")
    toxic = F.col("toxic").cast("int")
    by_word = seen.where("length(word) >= 4").distinct().groupBy("word").agg(F.sum(toxic).alias("bad"), F.sum(1 - toxic).alias("good"))
    stems = F.transform(F.sequence(F.lit(4), F.least(F.length("word"), F.lit(8))), lambda n: F.substring("word", 1, n))
    rows = (
        by_word.select("word", "bad", "good", F.explode(stems).alias("stem"))
        .groupBy("stem")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.max(F.struct("bad", "word")).alias("top"))
        .where("bad >= 4 and bad >= 19 * good")
        .collect()
    )
    terms: list[str] = []
    for row in sorted(rows, key=lambda r: (len(r.stem), r.stem)):
        if not any(row.stem.startswith(t) or t.startswith(row.stem) for t in terms):
            terms.append(row.top.word if row.top.bad >= 0.8 * row.bad else row.stem)
    return terms


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 12_000) -> ToxicityModel:
    """Learn the lexicon and what its hits are worth from labelled documents.

    Evidence for a kind of hit is the number of documents with it, told apart by the words around the
    first such hit. Those that share all words before or after it are copies and count once, so that
    copies of one document do not make all its words suspicious.

    ``labels`` has doc_id and toxic (1 or 0). At most ``max_docs`` labelled documents are used, the same
    ones on every run. Without labels the known terms count alone, exact or with slips; words that are merely
    near a term count only if labelled documents say so.
    """
    ship_package(docs.sparkSession)
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "toxic")
    terms = sorted({*KNOWN_TERMS, *learn_terms(sample)})

    def first_hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = SeenWords(FuzzyLexicon(terms))
        for batch in batches:
            found = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = text.lower().split()
                kinds: dict[Hit, tuple[str, str]] = {}
                for at, hit in enumerate(map(seen.__getitem__, words)):
                    if hit and hit not in kinds:
                        kinds[hit] = surroundings(words, at)
                found += [(*kind, toxic, *around) for kind, around in kinds.items()]
            yield pd.DataFrame(found, columns=["term", "edits", "toxic", "before", "after"])

    kind = ["term", "edits", "toxic"]
    hits = sample.mapInPandas(first_hits, "term string, edits int, toxic boolean, before string, after string")
    places = hits.groupBy(*kind, "before", "after").agg(F.count("*").alias("docs"))
    # An edited copy differs on one side of the hit and meets the others on the other side.
    places = places.groupBy(*kind, "before").agg(F.max(F.struct("docs", "after"))["after"].alias("after"))
    counted = places.groupBy(*kind).agg(F.countDistinct("after").alias("n"))
    seen = {(r.term, r.edits, r.toxic): r.n for r in counted.collect()}

    def share(kind: Hit, prior: float, weight: float) -> float:
        bad, good = seen.get((*kind, True), 0), seen.get((*kind, False), 0)
        return (bad + prior * weight) / (bad + good + weight)

    worth: dict[Hit, float] = {}
    for term in terms:
        known = term in KNOWN_TERMS
        exact = share((term, 0), 0.8, 1) if known else share((term, 0), 0.05, 4)
        for edits in [*range(edits_allowed(term) + 1), UNLIKE]:
            if edits == UNLIKE and seen.get((term, edits, True), 0) < 2:
                continue
            chance = share((term, edits), exact * 0.8**edits, 1) if edits else exact
            # By chance alone some words are rare in clean documents, so only rather pure kinds count.
            pure = seen.get((term, edits, True), 0) >= (19 if edits else 6) * seen.get((term, edits, False), 0)
            if pure and exact >= (0.5 if known else 0.6):
                worth[term, edits] = min(chance, 0.999)
    terms = sorted({term for term, _ in worth})
    return ToxicityModel(worth, terms)
