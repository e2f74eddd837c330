"""Abusive documents by a learnt lexicon that also matches misspelled terms.

The lexicon lies in a trie.  Levenshtein automata (Schulz and Mihov 2002) for
all of its terms run over a word at once: a state is the set of trie nodes
reached with so many edits, and most words leave it empty after a few letters.
A term counts less when the words around it show that it is quoted.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.llm.labelled import SAMPLE, labelled_sample
from revlake.session import stored

# Lengths of word beginnings that may become terms, for languages that inflect.
STEMS = range(4, 9)
# Abusive documents that must hold a term, and their least share of all that do.
SUPPORT, PRECISION = 4, 0.95
# Chance at most that a word without any bearing on abuse is found so telling.
CHANCE = 1e-3
# The same for a term that tells by itself: small enough for all words of a sample together.
SURE = 1e-9
# Words, and steps of the automata, that a task remembers.
REMEMBERED = 300_000
# Letters of a term from which on one edit, and two, still match.
ONE_EDIT, TWO_EDITS = 5, 10
# Other documents that make a word near a term one of its own, and no misspelling.
COMMON = 4
# Words before and after a term that tell quotation from abuse.
WINDOW = 6
QUOTED = 0.25
OPENING, CLOSING = "\"'“„«‹‘", "\"'”“»›’"
REPORTING = {"said", "says", "wrote", "writes", "called", "quoted", "quote", "word", "term", "slur", "insult"}

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGES = ".,;:!?()[]{}*_~-" + OPENING + CLOSING


@dataclass
class Lexicon:
    """Terms with weights; ``stems`` are terms that any ending may follow."""

    words: dict[str, float]
    stems: dict[str, float]
    _moves: dict = field(default_factory=dict, repr=False, compare=False)
    _known: dict = field(default_factory=dict, repr=False, compare=False)

    def __post_init__(self) -> None:
        self._children: list[dict[str, int]] = [{}]
        self._ends: list[list[tuple[str, bool]]] = [[]]
        self._edits = [0]  # the most edits that any term below a node allows
        for stem, terms in ((False, self.words), (True, self.stems)):
            for term in terms:
                edits, node = self.edits(term), 0
                self._edits[0] = max(self._edits[0], edits)
                for letter in term:
                    if letter not in self._children[node]:
                        self._children[node][letter] = len(self._children)
                        self._children.append({})
                        self._ends.append([])
                        self._edits.append(0)
                    node = self._children[node][letter]
                    self._edits[node] = max(self._edits[node], edits)
                self._ends[node].append((term, stem))
        self._start = self._closed({0: 0})

    @staticmethod
    def edits(term: str) -> int:
        return (len(term) >= ONE_EDIT) + (len(term) >= TWO_EDITS)

    def _closed(self, state: dict[int, int]) -> frozenset[tuple[int, int]]:
        """``state`` with the nodes reached by leaving out letters of a term."""
        todo = list(state.items())
        while todo:
            node, used = todo.pop()
            for child in self._children[node].values():
                if used + 1 <= self._edits[child] and used + 1 < state.get(child, 99):
                    state[child] = used + 1
                    todo.append((child, used + 1))
        return frozenset(state.items())

    def _step(self, state: frozenset[tuple[int, int]], letter: str) -> frozenset[tuple[int, int]]:
        after: dict[int, int] = {}

        def reach(node: int, used: int) -> None:
            if used <= self._edits[node] and used < after.get(node, 99):
                after[node] = used

        for node, used in state:
            reach(node, used + 1)  # a letter too many
            for other, child in self._children[node].items():
                reach(child, used + (other != letter))
        return self._closed(after)

    def _accepted(self, state: frozenset[tuple[int, int]], stem: bool) -> list[tuple[int, str]]:
        return [(used, t) for node, used in state for t, s in self._ends[node] if s == stem and used <= self.edits(t)]

    def match(self, word: str) -> tuple[str, int] | None:
        """The nearest term and its edits from ``word``, or from the word's beginning for a stem."""
        if word not in self._known:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            self._known[word] = self._match(word)
        return self._known[word]

    def _match(self, word: str) -> tuple[str, int] | None:
        state, found = self._start, []
        for letter in word:
            key = (state, letter)
            known = self._moves.get(key)
            if known is None:
                if len(self._moves) >= REMEMBERED:
                    self._moves.clear()
                state = self._step(state, letter)
                known = self._moves[key] = (state, self._accepted(state, True))
            state, stems = known
            found += stems
            if not state:
                break
        else:
            found += self._accepted(state, False)
        return min(found)[::-1] if found else None


def _quoted(words: list[str], at: int) -> bool:
    """Whether the word stands between quotation marks or beside a word that reports speech."""
    before, after = words[max(0, at - WINDOW): at + 1], words[at: at + WINDOW + 1]
    opened = any(w[0] in OPENING for w in before)
    closed = any(w.rstrip(".,;:!?")[-1:] in CLOSING and w.rstrip(".,;:!?") for w in after)
    return (opened and closed) or any(w.strip(EDGES) in REPORTING for w in [*before[:-1], *after[1:]])


@dataclass
class AbuseModel:
    lexicon: Lexicon
    # Log odds of abuse in a document without any term.
    base: float
    # Ordinary words that lie near a term.
    ordinary: frozenset[str] = frozenset()
    # Terms and edits that lead to ever new ordinary words.
    vague: frozenset[tuple[str, int]] = frozenset()

    def match(self, word: str) -> tuple[str, int] | None:
        """The term that ``word`` stands for and its edits."""
        found = self.lexicon.match(word)
        return None if found and found[1] and (word in self.ordinary or found in self.vague) else found

    def matches(self, text: str | None) -> list[tuple[str, int, bool]]:
        """Terms in the text with their edits and whether they are quoted."""
        words = WORD.findall((text or "").lower())
        known: dict[str, tuple[str, int] | None] = {}
        found = []
        for at, word in enumerate(words):
            if word in known:
                match = known[word]
            else:
                match = known[word] = self.match(word.strip(EDGES))
            if match:
                found.append((*match, _quoted(words, at)))
        return found

    def score(self, text: str | None) -> float:
        """0 to 1: each term counts once, at its plainest use; an edit costs a letter's share."""
        weights: dict[str, float] = defaultdict(float)
        for term, edits, quoted in self.matches(text):
            weight = self.lexicon.words.get(term) or self.lexicon.stems[term]
            weights[term] = max(weights[term], weight * (1 - edits / len(term)) * (QUOTED if quoted else 1.0))
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, self.base + sum(weights.values())))))


def _by_chance(held: int, others: int, share: float) -> float:
    """Upper bound (Chernoff) of the chance that so many of a word's documents
    are abusive if it falls into abusive ones no more often than their ``share``."""
    found = held / (held + others)
    if found <= share:
        return 1.0
    apart = found * math.log(found / share) + (1 - found) * math.log(max(1 - found, 1e-300) / (1 - share))
    return math.exp(-(held + others) * apart)


def _choose_terms(counts: dict[tuple[str, bool], tuple[int, int]], abusive: int, others: int) -> tuple[dict, dict]:
    """Words and stems, each with its log odds, without those that a chosen one covers."""
    weight = lambda k: math.log((counts[k][0] + 0.5) / (abusive + 1)) - math.log((counts[k][1] + 0.5) / (others + 1))
    words, stems = {}, {}
    # Short stems first: one that is as telling stands for all of its endings,
    # unless nearly all of its documents hold one and the same word.
    fullest: dict[str, int] = defaultdict(int)
    for (term, stem), (held, _) in counts.items():
        if not stem:
            for size in STEMS:
                fullest[term[:size]] = max(fullest[term[:size]], held)
    covered = lambda term: any(term[:size] in stems for size in STEMS if size <= len(term))
    for key in sorted((k for k in counts if k[1]), key=lambda k: (len(k[0]), k[0])):
        if not covered(key[0]) and fullest[key[0]] < 0.8 * counts[key][0]:
            stems[key[0]] = weight(key)
    for key in counts:
        if not key[1] and not covered(key[0]):
            words[key[0]] = weight(key)
    return words, stems


def fit_abuse(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE) -> AbuseModel:
    """Learn the lexicon from ``labels.toxic`` (1 or 0) on at most ``per_class``
    documents of each label.  Without abusive ones the lexicon is empty.  Copies
    count once, as they would make all of their words telling."""
    sample = stored(labelled_sample(docs, labels, "toxic", per_class).distinct(), "labelled-texts")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents of either label that hold each word and each word beginning."""
        held = (Counter(), Counter())
        sizes = [0, 0]
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sizes[label] += 1
                words = {w.strip(EDGES) for w in WORD.findall((text or "").lower())} - {""}
                held[label].update((w, False) for w in words)
                held[label].update({(w[:size], True) for w in words for size in STEMS if size <= len(w)})
        keys = [("", False), *(held[1].keys() | held[0].keys())]
        held[0]["", False], held[1]["", False] = sizes
        for k in range(0, len(keys), 50_000):
            some = keys[k: k + 50_000]
            columns = [[t for t, _ in some], [s for _, s in some], [held[1][x] for x in some], [held[0][x] for x in some]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["term", "stem", "abusive", "others"])

    counts = (
        sample.mapInArrow(terms, "term string, stem boolean, abusive long, others long")
        .groupBy("term", "stem")
        .agg(F.sum("abusive").alias("abusive"), F.sum("others").alias("others"))
    )
    telling = (F.col("abusive") >= SUPPORT) & (F.col("abusive") >= PRECISION * (F.col("abusive") + F.col("others")))
    rows = counts.where((F.col("term") == "") | telling).collect()
    sizes = next(((r["abusive"], r["others"]) for r in rows if not r["term"]), (0, 0))
    share = sizes[0] / max(1, sum(sizes))
    found = {
        (r["term"], r["stem"]): (r["abusive"], r["others"])
        for r in rows
        if r["term"] and (share == 1 or _by_chance(r["abusive"], r["others"], share) <= CHANCE)
    }
    lexicon = Lexicon(*_choose_terms(found, *sizes))

    def slips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Other documents that hold each word near a term."""
        held: Counter = Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if not label:
                    words = {w.strip(EDGES) for w in WORD.findall((text or "").lower())}
                    held.update((w, *m) for w in words if (m := lexicon.match(w)) and m[1])
        columns = [*zip(*held)] or [(), (), ()]
        kinds = (pa.string(), pa.string(), pa.int32(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip([*columns, [*held.values()]], kinds)], ["word", "term", "edits", "others"])

    near = sample.mapInArrow(slips, "word string, term string, edits int, others long").groupBy("word", "term", "edits").agg(F.sum("others").alias("others")).collect()
    rare: Counter = Counter()
    for r in near:
        if r["others"] < COMMON:
            rare[r["term"], r["edits"]] += r["others"]
    model = AbuseModel(lexicon, -3.0, frozenset(r["word"] for r in near if r["others"] >= COMMON), frozenset(k for k, n in rare.items() if n >= COMMON))

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The label of each document without any term."""
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([k for t, k in zip(*(c.to_pylist() for c in batch.columns)) if not model.matches(t)], pa.int32())], ["label"])

    seen = {r["label"]: r["count"] for r in sample.mapInArrow(without, "label int").groupBy("label").count().collect()}
    odds = math.log((seen.get(1, 0) + 0.5) / (sizes[0] + 1)) - math.log((seen.get(0, 0) + 0.5) / (sizes[1] + 1))
    # The most telling term always tells by itself.
    strongest = max([*lexicon.words.values(), *lexicon.stems.values()], default=6.0)
    base = max(-6.0, -0.9 * strongest, min(-1.0, odds))
    # A term that no other document holds tells by itself, unless chance may explain it.
    for (term, stem), (held, others) in found.items():
        kept = lexicon.stems if stem else lexicon.words
        if term in kept and not others and (share == 1 or _by_chance(held, others, share) <= SURE):
            kept[term] = max(kept[term], 0.01 - base)
    return replace(model, base=base)


def abuse_scores(docs: DataFrame, model: AbuseModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more abusive) of each row; null texts count as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(t.as_py()) for t in batch.column(1)], float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
