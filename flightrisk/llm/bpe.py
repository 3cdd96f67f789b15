"""Byte-level byte-pair encoding and decoding with a public tokenizer's vocabulary.

A word is held as the array of its parts and, beside it, the array of the merge ranks of
adjacent parts.  The smallest rank is looked up by a scan, its boundary deleted and the
ranks of the two neighbours refreshed, until no adjacent parts can merge.  Short words of
the same length are the rows of one matrix, and each step is taken for all of them at
once: as each loses one boundary a step, the matrix stays rectangular.  Ordinary words have
a few parts, for which a scan is quicker than any heap; very long ones use a heap.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flightrisk.llm.pretokens import CachedEncoder, spans

_SHORT = 40
DECODED_IDS = 1 << 17
_NEVER = np.iinfo(np.int32).max


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = (b for b in range(256) if b not in set(shown))
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder for one tokenizer file in the JSON format of ``tokenizers``."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        before = spec["pre_tokenizer"] or {}
        if (spec["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or spec["normalizer"]
                or before.get("add_prefix_space") or not before.get("use_regex", True)):
            raise ValueError("only byte-level BPE without a normalizer or prefix space is supported")
        if any(t[flag] for t in spec["added_tokens"] for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that take in their surroundings are not supported")
        vocabulary = spec["model"]["vocab"]
        alphabet = byte_alphabet()
        byte_of = {c: b for b, c in alphabet.items()}
        self._byte_ids = np.array([vocabulary[alphabet[b]] for b in range(256)], np.int32)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self._ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        self._merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        # the pairs in ascending order, to look up many ranks at once; the last one is never met
        pairs = np.array([*self._ranks, (_NEVER, _NEVER)], np.int64)
        pairs = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(pairs)
        self._pairs, self._pair_ranks = pairs[order], np.array([*self._ranks.values(), _NEVER], np.int32)[order]
        self._byte_ranks = self._ranks_of(np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256))
        bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()
                    if all(c in byte_of for c in token)}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        bytes_of |= {i: content.encode() for content, i in added.items()}
        # bytes of all ids end to end; one more id, without bytes, stands for all unknown ones
        tokens = [bytes_of.get(i, b"") for i in range(max(bytes_of) + 2)]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._sizes = np.array([len(token) for token in tokens])
        self._begins = np.cumsum(self._sizes) - self._sizes
        self._added = {content: np.array([i], np.int32).tobytes() for content, i in added.items()}
        longest_first = sorted(added, key=len, reverse=True)
        self._split_added = re.compile(f"({'|'.join(map(re.escape, longest_first))})").split if added else None
        self._cached = CachedEncoder(self._encode_words)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of parts, _NEVER for those that don't merge."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[at] == pairs, self._pair_ranks[at], _NEVER)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        ids = [b""] * len(words)
        by_length = defaultdict(list)
        for i, word in enumerate(words):
            if len(word) <= _SHORT:
                by_length[len(word)].append(i)
            else:
                ids[i] = np.array(self.merge_long(self._byte_ids[list(word)].tolist()), np.int32).tobytes()
        for length, places in by_length.items():
            data = np.frombuffer(b"".join([words[i] for i in places]), np.uint8).reshape(-1, length)
            for rows, parts in self.merge(data):
                flat, width = parts.tobytes(), 4 * parts.shape[1]
                for n, row in enumerate(rows.tolist()):
                    ids[places[row]] = flat[n * width:(n + 1) * width]
        return ids

    def merge(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge adjacent parts of words of one length, always the leftmost pair of the lowest rank.

        ``words`` has their bytes, a word a row.  Yields (rows, parts) for words that are done.
        """
        parts = self._byte_ids[words]
        ranks = self._byte_ranks[words[:, :-1].astype(np.int32) << 8 | words[:, 1:]]
        rows = np.arange(len(words))
        while ranks.shape[1] and len(rows):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), at]
            open_rows = lowest != _NEVER
            if not open_rows.all():
                yield rows[~open_rows], parts[~open_rows]
                rows, parts, ranks, at, lowest = (x[open_rows] for x in (rows, parts, ranks, at, lowest))
            every = np.arange(len(rows))
            parts[every, at] = self._merged[lowest]
            kept = np.ones(parts.shape, bool)
            kept[every, at + 1] = False
            parts = parts[kept].reshape(len(rows), -1) if len(rows) else parts[:, 1:]
            kept = np.ones(ranks.shape, bool)
            kept[every, at] = False
            ranks = ranks[kept].reshape(len(rows), ranks.shape[1] - 1)
            for left, there in ((at - 1, at > 0), (at, at < ranks.shape[1])):
                row, left = every[there], left[there]
                ranks[row, left] = self._ranks_of(parts[row, left], parts[row, left + 1])
        if len(rows):
            yield rows, parts

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges for a word of any length, with a heap and linked neighbours."""
        merged = self._merged.tolist()
        following = [*range(1, len(parts)), -1]
        previous = [*range(-1, len(parts) - 1)]
        heap = [(self._ranks[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self._ranks]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            after = following[at]
            if parts[at] < 0 or after < 0 or self._ranks.get((parts[at], parts[after])) != rank:
                continue  # one of the two has been merged since
            parts[at], parts[after] = merged[rank], -1
            following[at] = following[after]
            if following[at] >= 0:
                previous[following[at]] = at
            for left, right in ((previous[at], at), (at, following[at])):
                if left >= 0 and right >= 0 and (new := self._ranks.get((parts[left], parts[right]))) is not None:
                    heapq.heappush(heap, (new, left))
        return [p for p in parts if p >= 0]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers; None counts as empty."""
        split = [self._split_added(text or "") if self._split_added else [text or ""] for text in texts]
        plain = iter(self._cached.encode([part for parts in split for part in parts[::2]]))
        return [b"".join([self._added[part] if i % 2 else next(plain) for i, part in enumerate(parts)]) for parts in split]

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """Texts of ids laid end to end, ``lengths`` of them each; unknown ids count as empty."""
        texts, stops, unknown = [], np.cumsum(lengths), len(self._sizes) - 1
        # rows are taken together up to about DECODED_IDS ids, and longer ones in parts
        for rows in np.split(stops, np.flatnonzero(np.diff(stops // DECODED_IDS)) + 1) if len(stops) else ():
            start = int(stops[len(texts) - 1]) if texts else 0
            parts, ends = [], [np.zeros(1, np.int64)]
            for at in range(start, int(rows[-1]), DECODED_IDS):
                part = ids[at:min(at + DECODED_IDS, int(rows[-1]))]
                part = np.where((part >= 0) & (part < unknown), part, unknown)
                sizes = self._sizes[part]
                parts.append(self._bytes[spans(self._begins[part], sizes)].tobytes())
                ends.append(ends[-1][-1] + np.cumsum(sizes))
            text, cuts = b"".join(parts), np.concatenate(ends)[np.concatenate([[0], rows - start])].tolist()
            texts += [text[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
        return texts


@lru_cache(maxsize=2)
def _codec(definition: str) -> BytePairCodec:
    return BytePairCodec(definition)


def bpe_functions(spark: SparkSession, tokenizer_file: str):
    """(encode, decode): column functions from text to ``array<int>`` and back.

    Null texts encode to an empty array; null ids decode to an empty text.  The
    tokenizer's definition is read here and sent to the executors, a few megabytes.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(definition.value)
        ids = codec.encode(texts.to_pylist())
        offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), np.int32))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        flat = pc.fill_null(ids.flatten(), -1).to_numpy()
        return pa.array(_codec(definition.value).decode(flat, lengths), pa.string())

    def checked(function):
        return lambda column: function(F.col(column) if not isinstance(column, Column) else column)

    return checked(encode), checked(decode)
