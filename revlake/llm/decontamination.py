"""Documents that hold benchmark items, also with a few words changed.

The CGK random walk (Chakraborty, Goldenberg and Koucky 2016) copies a word
sequence to a longer one and stays on a word or moves on by a random bit that
depends on the word, so sequences within few edits agree in most places.
Sampling a few places gives a hash key; with several walks and samples, a
leaked item shares a key with its window of the document.  The matches are then
verified by exact edit distance over words (Myers 1999).
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scripts written without spaces, of which each character counts as a word: Thai to
# Tibetan, Khmer, kana and Chinese characters.
UNSPACED = "\u0e00-\u0fff\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\W{UNSPACED}]+|[{UNSPACED}]")
SPACED_WORD, ANY_UNSPACED = re.compile(r"\w+"), re.compile(f"[{UNSPACED}]")
# Longer items are searched for in parts of about this length.
PART = 50
# With a fifth of the words edited, walks agree in too few places for long keys.
PLACES = 2
# Share of the windows with as many edits as allowed that the keys must find,
# and the made-up windows on which their number is tried out.
RECALL, TRIALS = 0.99, 1000
# Items of a benchmark searched for in one pass over the documents.
BLOCK = 20_000
# Characters of documents held as words at a time.
BATCH_CHARS = 8_000_000

MATCHES = "doc_id long, item_id long, edits int, item_words int, last_word long"


def split_words(text: str | None) -> list[str]:
    """Lower-case words without punctuation."""
    text = (text or "").lower()
    # The plain pattern is much faster and does for most texts.
    return (WORD if ANY_UNSPACED.search(text) else SPACED_WORD).findall(text)


def nearest_span(item: list[int], words: list[int]) -> tuple[int, int]:
    """Fewest word edits between ``item`` and any span of ``words``, and the span's last place."""
    places: dict[int, int] = defaultdict(int)
    for k, word in enumerate(item):
        places[word] |= 1 << k
    every, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits, best = every, 0, len(item), (len(item), -1)
    for at, word in enumerate(words):
        same = places.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = (down | ~(diagonal | up)) & every, up & diagonal
        edits += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~(diagonal | rise)) & every, rise & diagonal & every
        best = min(best, (edits, at))
    return best


class ItemIndex:
    """Hash keys of benchmark items, searched in batches of documents."""

    def __init__(self, items: list[tuple[int, str | None]], max_edits: float, min_words: int):
        self.max_edits = max_edits
        texts = defaultdict(list)
        for item_id, text in items:
            words = tuple(split_words(text))
            if words:
                texts[words].append(item_id)
        # 0 stands between texts, and a walk would never move on from 1.
        self.vocabulary = {w: k + 2 for k, w in enumerate(sorted({w for words in texts for w in words}))}
        self.items = [([self.vocabulary[w] for w in words], ids) for words, ids in texts.items()]
        self.short = self._short([k for k, (words, _) in enumerate(self.items) if len(words) < min_words])
        # An item with few enough edits has a part with few enough edits.
        self.parts = []
        for k, (words, _) in enumerate(self.items):
            if len(words) >= min_words:
                cuts = np.linspace(0, len(words), max(1, round(len(words) / PART)) + 1).astype(int).tolist()
                self.parts += [(k, a, words[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        # Pairs of neighbouring words in any item; the vocabulary stays far below 2**31.
        pairs = {a << 32 | b for _, _, words in self.parts for a, b in zip(words[:-1], words[1:])}
        self.pairs = np.array(sorted(pairs), np.int64)
        # Parts of about the same length share windows.
        self.classes = defaultdict(list)
        for k, (_, _, words) in enumerate(self.parts):
            self.classes[int(np.log(len(words)) / np.log(1.25))].append(k)
        self.tables = {name: self._table(name, members) for name, members in self.classes.items()}

    def _short(self, members: list[int]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """By length, sorted hashes and numbers of the items that are only searched for word by word."""
        tables = {}
        for size in {len(self.items[k][0]) for k in members}:
            same = np.array([k for k in members if len(self.items[k][0]) == size])
            hashes = _hashes(np.array([self.items[k][0] for k in same]).ravel(), size)[::size]
            order = np.argsort(hashes, kind="stable")
            tables[size] = hashes[order], same[order]
        return tables

    def _verbatim(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """First place of each short item in each text."""
        for size, (table, members) in self.short.items():
            hashes = _hashes(words, size)
            at = np.searchsorted(table, hashes)
            seen = set()
            for start in np.flatnonzero(table[np.minimum(at, len(table) - 1)] == hashes).tolist():
                item, ids = self.items[members[at[start]]]
                doc = int(np.searchsorted(bounds, start, "right")) - 1
                if (doc, members[at[start]]) not in seen and words[start: start + size].tolist() == item:
                    seen.add((doc, members[at[start]]))
                    for item_id in ids:
                        yield doc, item_id, 0, size, start + size - 1 - int(bounds[doc])

    def _keys(self, words: np.ndarray, starts: np.ndarray, name: int, shortest: int) -> Iterator[np.ndarray]:
        """For each of endless walks, a key of the window at each start."""
        random = np.random.default_rng(name)
        # A walk moves on at every second place, so these places stay in the item.
        length = max(PLACES, int(1.5 * shortest))
        while True:
            odd = random.integers(1, 2**62, length) * 2 + 1
            sampled = set(random.choice(length, PLACES, replace=False).tolist())
            at, key = starts.copy(), np.zeros(len(starts), np.uint64)
            for place in range(max(sampled) + 1):
                word = words[at].astype(np.uint64)
                if place in sampled:
                    key = (key ^ (word + np.uint64(place + 1))) * np.uint64(0x9E3779B97F4A7C15)
                    key ^= key >> np.uint64(29)
                at += ((word * np.uint64(odd[place])) >> np.uint64(63)).astype(np.int64)
            yield key

    def _enough(self, name: int, shortest: int, longest: int) -> int:
        """The number of keys that finds ``RECALL`` of the windows with the most edits:
        words replaced, left out or put in, a third of the windows each."""
        allowed = lambda n: min(int(self.max_edits * n), n // 2)
        size = max(range(shortest, longest + 1), key=lambda n: allowed(n) / n)
        random = np.random.default_rng(size)
        items = random.integers(2, 2**30, (TRIALS, 3 * longest))
        items[:, size:] = 0
        windows = random.integers(2**30, 2**31, items.shape)
        for k, (item, window) in enumerate(zip(items[:, :size], windows)):
            places = random.choice(size, allowed(size), replace=False)
            if k % 3 == 0:
                window[:size] = np.where(np.isin(np.arange(size), places), window[:size], item)
            elif k % 3 == 1:
                window[: size - len(places)] = np.delete(item, places)
            else:
                window[: size + len(places)] = np.insert(item, places, window[-len(places):] if len(places) else [])
        starts = np.arange(2 * TRIALS) * 3 * longest
        found = np.zeros(TRIALS, bool)
        for count, key in enumerate(self._keys(np.concatenate([items, windows]).ravel(), starts, name, shortest), 1):
            found |= key[:TRIALS] == key[TRIALS:]
            if found.mean() >= RECALL:
                return count

    def _table(self, name: int, members: list[int]) -> tuple[int, int, list[tuple[np.ndarray, np.ndarray]]]:
        lengths = [len(self.parts[k][2]) for k in members]
        pad = [0] * (2 * max(lengths))
        words = np.array([w for k in members for w in [*self.parts[k][2], *pad]], np.int64)
        starts = np.cumsum([0, *(n + len(pad) for n in lengths[:-1])])
        count = self._enough(name, min(lengths), max(lengths))
        order = [(np.argsort(key, kind="stable"), key) for key in islice(self._keys(words, starts, name, min(lengths)), count)]
        return min(lengths), max(lengths), [(key[o], np.array(members)[o]) for o, key in order]

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, int]]:
        """Text number, item id, edits, item length and last word of each item found in each text."""
        docs = [[self.vocabulary.get(w, 0) for w in split_words(t)] for t in texts]
        if not self.items:
            return
        gap = 3 * max(len(words) for words, _ in self.items)
        bounds = np.cumsum([0, *(len(d) + gap for d in docs)])
        words = np.zeros(bounds[-1], np.int64)
        inside = np.zeros(len(words), bool)
        for start, doc in zip(bounds, docs):
            # Each word that no item has gets a number of its own, so that walks leave it too.
            row = np.array(doc, np.int64)
            words[start: start + len(doc)] = np.where(row > 0, row, len(self.vocabulary) + 2 + np.arange(len(row)))
            inside[start: start + len(doc)] = True
        yield from self._verbatim(words, bounds)
        if not self.parts:
            return
        pairs = words[:-1] << 32 | words[1:]
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        known = np.concatenate([[0], np.cumsum((self.pairs[at] == pairs) if len(self.pairs) else np.zeros(len(pairs), bool))])
        found = defaultdict(set)
        for name, (shortest, longest, keys) in self.tables.items():
            # An edit breaks two pairs at most, so a match keeps this many.
            least = min(n - 1 - 2 * int(self.max_edits * n) for n in range(shortest, longest + 1))
            size = longest + int(self.max_edits * longest)
            last = np.minimum(np.arange(len(known)) + size, len(known) - 1)
            starts = np.flatnonzero((known[last] - known >= max(1, least)) & inside)
            if not len(starts):
                continue
            for key, (table, members) in zip(islice(self._keys(words, starts, name, shortest), len(keys)), keys):
                low, high = np.searchsorted(table, key), np.searchsorted(table, key, "right")
                for k in np.flatnonzero(high > low):
                    for member in members[low[k]: high[k]]:
                        item, offset, _ = self.parts[member]
                        # Where the whole item would start, if its document has room for that.
                        text = int(bounds[np.searchsorted(bounds, starts[k], "right") - 1]) if offset else 0
                        found[item].add(max(int(starts[k]) - offset, text))
        for member, starts in found.items():
            item, ids = self.items[member]
            spare = int(self.max_edits * len(item))
            best: dict[int, tuple[int, int]] = {}
            for first, final in _runs(sorted(starts), len(item)):
                doc = int(np.searchsorted(bounds, first, "right")) - 1
                begin = max(first - spare, int(bounds[doc]))
                edits, end = nearest_span(item, words[begin: final + len(item) + spare].tolist())
                if edits <= spare:
                    best[doc] = min(best.get(doc, (edits, begin + end)), (edits, begin + end))
            for doc, (edits, end) in best.items():
                for item_id in ids:
                    yield doc, item_id, edits, len(item), end - int(bounds[doc])


def _hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each place on."""
    out = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        out = (out ^ words[k: k + len(out)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _runs(starts: list[int], gap: int) -> Iterator[tuple[int, int]]:
    """First and last of each run of starts less than ``gap`` apart."""
    first = last = starts[0]
    for start in starts[1:]:
        if start - last >= gap:
            yield first, last
            first = start
        last = start
    yield first, last


def _search(index: ItemIndex):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids, held = [], [], 0
            rows = []
            for k, (doc_id, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1))):
                texts.append(text.as_py())
                ids.append(doc_id)
                held += len(texts[-1] or "")
                if held > BATCH_CHARS or k == batch.num_rows - 1:
                    rows += [(ids[doc], *match) for doc, *match in index.search(texts)]
                    texts, ids, held = [], [], 0
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], ["doc_id", "item_id", "edits", "item_words", "last_word"]
                )

    return search


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str | None]]]:
    block = []
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        block.append(tuple(row))
        if len(block) == BLOCK:
            yield block
            block = []
    yield block


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, min_words: int = 5) -> DataFrame:
    """One row per document and benchmark item that it holds.

    An item is held if some span of the document turns into it by editing at
    most ``max_edits`` of the item's words; case and punctuation don't count.
    Columns: ``doc_id``, ``item_id``, ``edits`` (fewest), ``item_words`` and
    ``last_word``, where the best span ends (the document's words count from 0).
    Characters of scripts without spaces count as words.  Items of fewer than
    ``min_words`` words are found only as they are; leave very short ones out of
    the benchmark, as ordinary prose holds them too.  Null texts and items
    without words are never found.  Equal items are each reported.  A benchmark is searched for in blocks, one pass over the documents each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = None
    for block in _blocks(benchmark):
        leaks = docs.mapInArrow(_search(ItemIndex(block, max_edits, min_words)), MATCHES)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, min_words: int = 5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item of ``min_words`` words or more.

    Shorter items say little about a document and cost none its place.  Rows
    that share a ``doc_id`` share its fate; rows without one stay.
    """
    leaked = benchmark_leaks(docs, benchmark, max_edits, min_words).where(F.col("item_words") >= min_words).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)
