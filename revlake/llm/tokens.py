"""Fast token ids of whole texts from the vocabulary files of public tokenizers.

Both kinds of tokenizer used here split a text at white space and between
letters and punctuation before they merge letters, so the ids of a text are the
ids of its pieces in order.  Pieces are cut for many texts at once, each
different one is encoded by the tokenizers library once, and the ids are then
gathered; natural text repeats most of its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

TEXT_BYTES = 8 << 20  # of texts cut at a time
# Pieces remembered in each of two generations, about 80 MB; the older one goes when the newer is full.
REMEMBERED = 450_000
# What may stand between pieces that are encoded together: one token that no piece holds.
BETWEEN = ("\n", " \x01 ")
# White space beyond ASCII and names of special tokens: such texts are encoded as they are.
UNUSUAL = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80|<\|")
ALONE = re.compile(rb"[\x00-\x1f]|" + UNUSUAL.pattern)  # pieces with these are encoded one by one
TOGETHER = 4096


def _bytes(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


SPACE = _bytes(b"\t\n\v\f\r ")
LETTER = _bytes(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
PUNCTUATION = _bytes(b"""!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~""")


def piece_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where pieces start in UTF-8 ``data``, of which texts start at ``texts``.

    A word takes the space before it along and ends before ASCII punctuation
    that follows ASCII letters; other white space stands for itself.
    """
    space = SPACE[data]
    fresh = np.zeros(len(data), bool)
    fresh[texts] = True
    after_space = np.concatenate([[False], space[:-1]]) & ~fresh
    word = ~space & (after_space | fresh)
    start = fresh | space & ~after_space
    begins = np.flatnonzero(~space & after_space)
    start[begins - 1] = True
    start[begins[data[begins - 1] != 32]] = True
    # The first byte of a word that is no ASCII letter or digit, if it is punctuation.
    other = np.flatnonzero(~space & ~LETTER[data])
    number = np.cumsum(word, dtype=np.int32)[other]
    first = np.concatenate([[True], number[1:] != number[:-1]])[: len(other)]
    start[other[first & PUNCTUATION[data[other]] & ~word[other]]] = True
    return np.flatnonzero(start)


class PieceEncoder:
    """Encodes texts with one tokenizer file, just as the library does by default without added tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        tokens = {s: self._tokenizer.encode(s, add_special_tokens=False).ids for s in BETWEEN}
        self._between, (self._cut,) = next((s, ids) for s, ids in tokens.items() if len(ids) == 1)

    def _words(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces that hold more than white space and nothing that ``ALONE`` names."""
        text = self._between.encode().join(pieces).decode()
        ids = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        cuts = np.flatnonzero(ids == self._cut) * 4
        held = ids.tobytes()
        return [held[a:b] for a, b in zip([0, *(cuts + 4).tolist()], [*cuts.tolist(), len(held)])]

    def _plain(self, texts: list[bytes]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _pieces(self, pieces: list[bytes]) -> list[bytes]:
        if len(self._known) > REMEMBERED:
            self._known, self._older = {}, self._known
        known, older = self._known, self._older
        known.update((p, older[p]) for p in pieces if p not in known and p in older)
        missing = [p for p in pieces if p not in known]
        unlike = [p for p in missing if p.isspace() or ALONE.search(p)]
        known.update(zip(unlike, self._plain(unlike)))
        for k in range(0, len(missing), TOGETHER):
            words = [p for p in missing[k: k + TOGETHER] if p not in known]
            if words:
                known.update(zip(words, self._words(words)))
        return [known[p] for p in pieces]

    def encode(self, texts: pa.Array) -> Iterator[list[np.ndarray]]:
        """Ids of each text as unsigned 32-bit numbers, for some texts at a time; none for null."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + TEXT_BYTES, "right")) - 1)
            yield self._encode_some(data[bounds[row]: bounds[end]], bounds[row: end + 1] - bounds[row])
            row = end

    def _encode_some(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        if not len(data):
            return [np.zeros(0, np.uint32)] * (len(bounds) - 1)
        starts = piece_starts(data, bounds[:-1][bounds[1:] > bounds[:-1]])
        buffers = [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()
        encoded = self._pieces(pieces.dictionary.to_pylist())
        sizes = np.fromiter(map(len, encoded), np.int32, len(encoded)) // 4
        which = pieces.indices.to_numpy()
        length = sizes[which]
        ends = np.cumsum(length, dtype=np.int32)
        place = np.repeat((np.cumsum(sizes, dtype=np.int32) - sizes)[which] - (ends - length), length)
        place += np.arange(ends[-1], dtype=np.int32)
        ids = np.frombuffer(b"".join(encoded), "<u4")[place]
        cuts = np.concatenate([[0], ends])[np.searchsorted(starts, bounds)]
        out = [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        unusual = {int(np.searchsorted(bounds, m.start(), "right")) - 1 for m in UNUSUAL.finditer(data)}
        for k in unusual:
            out[k] = np.frombuffer(self._plain([data[bounds[k]: bounds[k + 1]].tobytes()])[0], "<u4")
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    return PieceEncoder(path)
