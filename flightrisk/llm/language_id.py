"""Language of texts by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of one to three characters in the order of
their frequency.  A text belongs to the language from whose profile its own differs
least: each of its n-grams adds the number of places by which its rank is out of place,
or the length of the profile if the language lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_LENGTH = 400
UNDETERMINED = "und"

_PIECE = 1 << 20
_HELD_GRAMS = 2_000_000


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _merge(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, where = np.unique(np.concatenate(grams), return_inverse=True)
    return distinct, np.bincount(where, np.concatenate(counts), len(distinct)).astype(np.int64)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, in ascending order, and how often each occurs.

    Letters are lower-cased, everything else separates words, and a word's first and last
    letters also form n-grams with the gap beside them.  Three code points fit into one
    64-bit integer, which stands for the n-gram.
    """
    grams, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    text = (text or "").lower()
    stop = 0
    while stop < len(text):
        start, stop = stop, stop + _PIECE
        while stop < len(text) and text[stop].isalpha():  # a long text is cut between words
            stop += 1
        points = np.frombuffer(text[start:stop].encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = np.concatenate([[False], _letters()[points], [False]])
        points = np.where(letter, np.concatenate([[0], points, [0]]), 32).astype(np.int64)
        points = points[letter | np.concatenate([[True], letter[:-1]])]
        if len(points) < 3:
            continue
        pairs = (points[:-1] << 21) | points[1:]
        triples = (pairs[:-1] << 21) | points[2:]
        found = np.concatenate([points[points != 32], pairs, triples[points[1:-1] != 32]])
        distinct, n = np.unique(found, return_counts=True)
        grams.append(distinct)
        counts.append(n)
    return (grams[1], counts[1]) if len(grams) == 2 else _merge(grams, counts)


def _by_rank(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return grams[np.argsort(-counts, kind="stable")[:PROFILE_LENGTH]]


@dataclass
class LanguageProfiles:
    """For every n-gram of any profile, its rank in each language."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def distance(self, text: str | None) -> np.ndarray | None:
        """Mean distance of the text from each language, 0 to 1; None without letters."""
        top = _by_rank(*gram_counts(text))
        if not len(top):
            return None
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        out = np.abs(self.ranks[at] - np.arange(len(top))[:, None])
        out[(self.grams[at] != top)[:, None] | (self.ranks[at] == PROFILE_LENGTH)] = PROFILE_LENGTH
        return out.mean(axis=0) / PROFILE_LENGTH

    def predict(self, text: Column | str) -> Column:
        """Struct of ``lang`` and ``score``, which is 1 for a text just like the profile.

        ``lang`` is ``und``, with score 0, for a text that is null or has no letter, and
        for all texts if no language was learned.  Ties go to the first name.
        """
        profiles = self

        @F.pandas_udf("lang string, score double")
        def language(texts: pd.Series) -> pd.DataFrame:
            out = []
            for text in texts:
                far = profiles.distance(text) if profiles.languages else None
                out.append((UNDETERMINED, 0.0) if far is None else
                           (profiles.languages[far.argmin()], 1 - far.min()))
            return pd.DataFrame(out, columns=["lang", "score"])

        return language(text)


def learn_profiles(docs: DataFrame) -> LanguageProfiles:
    """Profiles from all rows of ``docs`` (text, lang) with a language; other rows are ignored.

    What reaches the driver is PROFILE_LENGTH rows for each language.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, tuple[list, list]] = {}

        def rows() -> Iterator[pd.DataFrame]:
            for lang, found in held.items():
                grams, n = _merge(*found)
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})

        size = 0
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                grams, n = gram_counts(text)
                mine = held.setdefault(lang, ([], []))
                mine[0].append(grams)
                mine[1].append(n)
                size += len(grams)
                if size > _HELD_GRAMS:
                    held = {k: tuple([x] for x in _merge(*v)) for k, v in held.items()}
                    size = sum(len(v[0][0]) for v in held.values())
                    if size > _HELD_GRAMS // 2:
                        yield from rows()
                        held, size = {}, 0
        yield from rows()

    by_rank = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (docs.where("lang is not null and text is not null").select("text", "lang")
           .mapInPandas(count, "lang string, gram long, n long")
           .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(by_rank) - 1).where(F.col("rank") < PROFILE_LENGTH)
           .select("lang", "gram", "rank").toPandas())
    languages = sorted(top["lang"].unique())
    grams = np.unique(top["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams), len(languages)), PROFILE_LENGTH, np.int64)
    ranks[np.searchsorted(grams, top["gram"]), np.searchsorted(languages, top["lang"])] = top["rank"]
    return LanguageProfiles(languages, grams, ranks)
