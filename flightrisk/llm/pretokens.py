"""Cutting texts into the words of a byte-level tokenizer, so that each distinct one is encoded once.

Byte-level vocabularies split a text before they merge anything:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Here the same cuts are found for many texts at once from the kinds of neighbouring
characters.  Words are told apart by a 64-bit hash, and the ids of words met before are kept.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex

from flightrisk.llm.shingles import mix

_OTHER, _LETTER, _NUMBER, _SPACE, _END = range(5)
_PIECE = 1 << 19
_KNOWN_WORDS = 500_000
# A place where the pattern always cuts: a single space between two characters that are no white space.
_CUT = re.compile(r"(?<=\S) (?=\S)")


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Kind of every code point."""
    kinds = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start():run.end()] = kind
    return kinds


def word_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True where a word begins, for texts as code points that each close with an end mark at ``ends``."""
    kind = _kinds()[points]
    kind[ends] = _END
    starts = np.ones(len(points), bool)
    starts[1:] = kind[1:] != kind[:-1]
    starts[ends] = True
    # the last white space before anything else stands alone, or joins what follows if it is a space
    last = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] < _SPACE))
    starts[last] = True
    starts[last[points[last] == 32] + 1] = False
    quote = np.flatnonzero((points == 39) & starts)
    after = np.concatenate([points, np.zeros(2, points.dtype)])
    one, two = after[quote + 1], after[quote + 2]
    short = quote[np.isin(one, [ord(c) for c in "stmd"])]
    long = quote[np.isin(one.astype(np.int64) << 32 | two, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]
    starts[short + 1] = starts[long + 1] = False
    starts[short + 2] = starts[long + 3] = True
    return starts


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places starts[0], starts[0] + 1, ... of all spans, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class CachedEncoder:
    """Encodes whole texts with a function for lists of distinct words, given as UTF-8."""

    def __init__(self, encode_words: Callable[[list[bytes]], list[bytes]]):
        self._encode_words = encode_words
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._starts = self._lengths = np.empty(0, np.int64)
        self._ids = np.empty(0, np.int32)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        ids = self._encode_words(words)
        lengths = np.array([len(i) // 4 for i in ids], np.int64)
        starts = len(self._ids) + np.cumsum(lengths) - lengths
        self._ids = np.concatenate([self._ids, np.frombuffer(b"".join(ids), np.int32)])
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._starts = np.insert(self._starts, at, starts)
        self._lengths = np.insert(self._lengths, at, lengths)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        joined = "\0".join([*pieces, ""])
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(piece) + 1 for piece in pieces]) - 1
        first = np.flatnonzero(word_starts(points, ends))
        data = joined.encode()
        text = np.frombuffer(data, np.uint8)
        # where each word begins in UTF-8, whose characters begin with any byte but 80-BF
        begin = first if len(text) == len(points) else np.flatnonzero((text & 0xC0) != 0x80)[first]
        size = np.diff(begin, append=len(text))
        place = np.arange(len(text)) - np.repeat(begin, size)
        hashes = np.add.reduceat(mix((place.astype(np.uint64) + np.uint64(1) << np.uint64(8)) | text), begin)
        distinct, example, which = np.unique(hashes, return_index=True, return_inverse=True)

        if len(self._hashes) > _KNOWN_WORDS:
            self._forget()
        at = np.minimum(np.searchsorted(self._hashes, distinct), max(len(self._hashes) - 1, 0))
        new = self._hashes[at] != distinct if len(self._hashes) else np.ones(len(distinct), bool)
        places = begin[example[new]]
        self._learn(distinct[new], [data[a:b] for a, b in zip(places.tolist(), (places + size[example[new]]).tolist())])

        at = np.searchsorted(self._hashes, distinct)[which]
        lengths = self._lengths[at]
        closing = np.searchsorted(first, ends)
        lengths[closing] = 0
        ids = self._ids[spans(self._starts[at], lengths)].tobytes()
        stops = (4 * np.cumsum(lengths)[closing]).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, taken in pieces of about half a million characters."""
        out: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, str]] = []
        size = 0

        def settle() -> None:
            for (i, _), ids in zip(waiting, self._encode_pieces([piece for _, piece in waiting])):
                out[i].append(ids)
            waiting.clear()

        for i, text in enumerate(texts):
            start = 0
            while start < len(text):
                cut = _CUT.search(text, start + _PIECE) if len(text) - start > _PIECE else None
                end = cut.start() if cut else len(text)
                waiting.append((i, text[start:end]))
                size += end - start
                start = end
                if size >= _PIECE:
                    settle()
                    size = 0
        if waiting:
            settle()
        return [b"".join(parts) for parts in out]
