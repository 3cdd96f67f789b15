"""Word shingles of a text as sets of 64-bit hashes, and their SuperMinHash signatures."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_PIECE = 1 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash for each run of anything but ASCII white space.

    It sums a random-looking value for each byte and its place in the word.
    """
    found = []
    start = 0
    while start < len(data):
        cut = data.find(b" ", start + _PIECE) if len(data) - start > _PIECE else -1
        end = len(data) if cut < 0 else cut
        piece = np.frombuffer(b" %b " % data[start:end], np.uint8)
        space = _SPACE[piece]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        starts, lengths = edges[::2], edges[1::2] - edges[::2]
        if len(starts):
            first = np.cumsum(lengths) - lengths
            place = np.arange(first[-1] + lengths[-1], dtype=np.uint64) - np.repeat(first, lengths).astype(np.uint64)
            found.append(np.add.reduceat(mix((place + np.uint64(1) << np.uint64(8)) | piece[~space]), first))
        start = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of so many words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A
    text of fewer words than a shingle has its whole sequence as one; without
    words, or for None, the set is empty.
    """
    hashes = word_hashes((text or "").encode("utf-8", "surrogatepass").translate(_LOWER))
    if not len(hashes):
        return hashes
    size = min(len(hashes), words)
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        out = out * _GOLDEN + hashes[i:len(hashes) - size + i + 1]
    return np.unique(mix(out))


def superminhash(elements: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signature of a non-empty set of distinct 64-bit elements.

    Every element visits the slots in a random order of its own; a slot keeps the
    smallest (rank of the visit + random fraction).  Ranks are handled one at a time
    for all elements together, and the loop ends as soon as no later rank can lower
    any slot: after one or two ranks for sets much larger than the signature.
    """
    signature = np.full(slots, np.inf)
    rows = np.arange(len(elements))
    order = None
    state = elements
    for rank in range(slots):
        state = mix(state + _GOLDEN)
        fraction = (state >> np.uint64(32)).astype(np.float64) * 2.0 ** -32
        pick = rank + (((state & np.uint64(0xFFFFFFFF)) * np.uint64(slots - rank)) >> np.uint64(32)).astype(np.int64)
        if rank == 0:
            slot = first = pick
        else:
            if order is None:  # positions after the swap of the first rank
                order = np.tile(np.arange(slots, dtype=np.min_scalar_type(slots)), (len(elements), 1))
                order[rows, first] = 0
            slot = order[rows, pick]
            order[rows, pick] = order[:, rank]
        np.minimum.at(signature, slot, rank + fraction)
        if signature.max() < rank + 1:
            break
    return signature


def band_hashes(signature: np.ndarray, bands: int) -> np.ndarray:
    """One signed 64-bit hash for each band of equally many consecutive slots."""
    rows = signature.view(np.uint64).reshape(bands, -1)
    out = np.arange(1, bands + 1, dtype=np.uint64)
    for column in rows.T:
        out = mix(out + column + _GOLDEN)
    return out.view(np.int64)
