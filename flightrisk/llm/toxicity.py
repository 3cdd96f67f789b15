"""Toxicity of texts by character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its character n-grams, hashed into a fixed number of buckets.  Each
bucket has the logarithm of how much likelier it is among toxic texts than among clean
ones; a logistic regression on the presence of buckets, scaled by these ratios, gives the
probability that a text is toxic.  Rare insults count for much and common syllables for
little, however long the text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightrisk.llm.scratch import Scratch

GRAM_SIZES = range(4, 7)
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS

_PIECE = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def gram_buckets(text: str | None, wanted: np.ndarray) -> np.ndarray:
    """Distinct buckets of the n-grams of a text, among those that ``wanted`` marks."""
    found = []
    text = f" {(text or '').lower()} "
    for start in range(0, len(text), _PIECE):
        piece = text[start:start + _PIECE + GRAM_SIZES[-1] - 1]
        points = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        value = points
        for size in range(2, GRAM_SIZES[-1] + 1):
            value = value[:-1] * _BASE + points[size - 1:]
            if size in GRAM_SIZES:
                buckets = ((value ^ (value >> np.uint64(32))) * _SPREAD) >> np.uint64(64 - BUCKET_BITS)
                found.append(buckets[wanted[buckets]])
    return np.unique(np.concatenate(found)).astype(np.int32)


@dataclass
class ToxicityModel:
    """Weight of each bucket, and the log-odds of a text that has none of them."""

    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Probability that a text is toxic; a null text counts as empty."""
        weights, intercept = self.weights, self.intercept
        wanted = weights != 0

        @F.pandas_udf("double")
        def toxicity(texts: pd.Series) -> pd.Series:
            odds = [intercept + weights[gram_buckets(t, wanted)].sum() for t in texts]
            return pd.Series(1 / (1 + np.exp(-np.clip(np.array(odds, float), -500, 500))))

        return toxicity(text)


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, max_features: int = 10_000,
          least_evidence: float = 4.0) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0/1).

    At most ``max_labelled`` labelled documents are used, chosen by a hash of their id.
    Null labels are ignored; a document with several labels is toxic if one says so.  A
    bucket becomes a feature if its log-count ratio is ``least_evidence`` standard errors
    from zero; the ``max_features`` clearest stay.  Without labels of both kinds, or
    without features, every text gets the share of toxic labels.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    chosen = (labels.where("toxic is not null and doc_id is not null")
              .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    chosen = scratch.keep(chosen, "chosen")
    texts = scratch.keep(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                         .select("text", "toxic"), "texts")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every = np.ones(BUCKETS, bool)
        seen = np.zeros((BUCKETS + 1, 2), np.int64)  # the last row counts texts
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[gram_buckets(text, every), int(toxic > 0)] += 1
                seen[BUCKETS, int(toxic > 0)] += 1
        some = np.flatnonzero(seen.any(axis=1))
        yield pd.DataFrame({"bucket": some.astype(np.int32), "clean": seen[some, 0], "toxic": seen[some, 1]})

    counted = texts.mapInPandas(count, "bucket int, clean long, toxic long").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()  # a row a bucket at most
    counts = np.zeros((BUCKETS + 1, 2))
    counts[counted["bucket"]] = counted[["clean", "toxic"]]
    total, counts = counts[-1] + 2, counts[:-1] + 1
    ratios = np.log(counts[:, 1] / total[1]) - np.log(counts[:, 0] / total[0])
    evidence = np.abs(ratios) / np.sqrt((1 / counts - 1 / total).sum(axis=1))
    features = np.argsort(-evidence, kind="stable")[:max_features]
    features = np.sort(features[evidence[features] >= least_evidence])
    weights = np.zeros(BUCKETS)
    if total.min() == 2 or not len(features):
        scratch.drop("chosen", "texts")
        return ToxicityModel(weights, float(np.log((total[1] - 1) / (total[0] - 1))))

    wanted = np.zeros(BUCKETS, bool)
    wanted[features] = True

    @F.udf(VectorUDT())
    def scaled(text: str | None):
        present = gram_buckets(text, wanted)
        return Vectors.sparse(len(features), np.searchsorted(features, present), ratios[present])

    examples = scratch.keep(texts.select(F.col("toxic").cast("double").alias("label"),
                                         scaled("text").alias("features")), "examples")
    fitted = LogisticRegression(regParam=1e-4, maxIter=100, standardization=False).fit(examples)
    weights[features] = fitted.coefficients.toArray() * ratios[features]
    scratch.drop("chosen", "texts", "examples")
    return ToxicityModel(weights, float(fitted.intercept))
