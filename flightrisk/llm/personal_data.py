"""Personal data in texts: fixed rules, and secrets found by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers follow fixed rules.
Passwords, tokens and keys follow none, so several unreliable labelers vote on every long
mixture of letters and digits, and on whatever follows a word that announces a secret: one
by its pattern, one by a list of such words, one by the signs before it, one by how letters
and digits alternate.  Expectation
maximisation over the votes of the whole corpus estimates how reliable each labeler is and
how likely each candidate is a secret; a logistic regression trained on that decides.

Everything is built from Spark SQL functions and Spark ML.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]

# Words that announce a secret, and words that announce some other number or name.
ANNOUNCING = "password|passwd|passphrase|pwd|token|secret|key|apikey|auth|bearer|credential|credentials"
HARMLESS = "version|commit|revision|sha|checksum|hash|isbn|figure|page|file|id"
# The value right after an announcing word, up to a blank, quote, bracket or separator.
_ANNOUNCED = (rf"""(?<=[ \t:="'])(?<=(?<![A-Za-z])(?i:{ANNOUNCING})["']?[ \t]?[:=]?[ \t]?["']?)"""
              r"""[^\s"'<>(){}\[\],;&|:=][^\s"'<>(){}\[\],;&|]*(?<![.!?:])""")
_LONG = r"(?<![A-Za-z0-9@_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+(?!@)"

# Possessive quantifiers and the look-behinds keep the search linear on long runs; they
# change no match, since a run that can't match from its start can't from its middle.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": f"{_ANNOUNCED}|{_LONG}",
}
# A text without this character or class has no match.
_NEEDS = {"email": "@", "phone": "+"}
_NEEDS_CLASS = {"secret": f"[0-9]|(?i:{ANNOUNCING})"}
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
LABELERS = ("pattern", "gazetteer", "context", "alternation")
_SPAN = "struct<start:int,stop:int,value:string,before:string>"


def _matches(text: Column, kind: str) -> Column:
    """All matches in order, with their place in code points and the text just before.

    The matches and the gaps between them are cut by the same pattern, so the lengths of
    both add up to the places.
    """
    pattern = F.lit(PATTERNS[kind])
    cuts = F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"),
                        F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    none = F.expr(f"cast(array() as array<{_SPAN}>)")

    def add(found: Column, cut: Column) -> Column:
        start = found["place"] + F.length(cut["gap"])
        stop = start + F.length(cut["value"])
        span = F.struct(start.alias("start"), stop.alias("stop"), cut["value"].alias("value"),
                        F.right(cut["gap"], F.lit(24)).alias("before"))
        return F.when(cut["value"].isNull(), found).otherwise(
            F.struct(stop.alias("place"), F.concat(found["spans"], F.array(span)).alias("spans")))

    spans = F.aggregate(cuts, F.struct(F.lit(0).alias("place"), none.alias("spans")), add)["spans"]
    present = F.contains(text, F.lit(_NEEDS[kind])) if kind in _NEEDS else text.rlike(_NEEDS_CLASS.get(kind, "[0-9]"))
    return F.when(present, spans).otherwise(none)


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, -place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str):
    def test(span: Column) -> Column:
        value = span["value"]
        if kind == "ip":
            return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
        digits = F.regexp_replace(value, "[^0-9]", "")
        if kind == "phone":
            return F.length(digits).between(9, 15)
        return F.length(digits).between(13, 19) & _passes_luhn(digits)

    return test


def base_spans(text: Column, kind: str) -> Column:
    """Leftmost matches of one of BASE_KINDS that don't overlap; those that fail its test go."""
    found = _matches(F.coalesce(text, F.lit("")), kind)
    return found if kind == "email" else F.filter(found, _valid(kind))


def _features(span: Column) -> list[Column]:
    """What is to be seen of a candidate, each 0 or 1."""
    value, before = span["value"], span["before"]
    changes = F.length(F.regexp_replace(value, "[A-Za-z]+([0-9]|$)|[0-9]+([A-Za-z]|$)", "."))
    return [flag.cast("int") for flag in (
        value.rlike("^[0-9a-f]+$"), value.rlike("^[0-9A-Z]+$"),
        before.rlike(rf"(?i)(?:^|[^a-z])(?:{ANNOUNCING})[^A-Za-z0-9]*$"),
        before.rlike(rf"(?i)(?:^|[^a-z])(?:{HARMLESS})[^A-Za-z0-9]*$"),
        before.rlike("[=:\"'] ?[\"']?$"), before.rlike("[/#&?]$"), changes >= 3, F.length(value) >= 32,
        F.length(value) < 16, value.rlike("[^A-Za-z]") & value.rlike("[A-Za-z]"))]


def _votes(seen: list[int]) -> tuple[int | None, ...]:
    """Each labeler's vote on a candidate with these features: 1, 0 or None for no opinion.

    A short value is too short to alternate; there, a mixture of signs is the pattern.
    """
    lower_hex, upper, announced, harmless, assigned, in_path, alternates, _, short, mixed = seen
    return (int(bool(mixed if short else lower_hex or upper)), 1 if announced else 0 if harmless else None,
            1 if assigned else 0 if in_path else None, None if short else int(alternates))


def estimate(counts: dict[tuple[int | None, ...], int], rounds: int = 50) -> dict[tuple[int | None, ...], float]:
    """Probability of being a secret for each combination of votes, by expectation maximisation.

    It starts from labelers that are right four times in five.  ``counts`` has one entry
    for each combination that occurs, 81 at most.
    """
    prior, right = 0.5, [[0.8, 0.8] for _ in LABELERS]  # right[labeler][class]
    chance: dict[tuple[int | None, ...], float] = {}
    for _ in range(rounds):
        for votes in counts:
            odds = math.log(prior / (1 - prior))
            for (no, yes), vote in zip(right, votes):
                if vote is not None:
                    odds += math.log(yes / (1 - no)) if vote else math.log((1 - yes) / no)
            chance[votes] = 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))
        total = sum(counts.values())
        prior = (sum(n * chance[v] for v, n in counts.items()) + 1) / (total + 2)
        for i in range(len(LABELERS)):
            for truth in (0, 1):
                weight = {v: n * (chance[v] if truth else 1 - chance[v]) for v, n in counts.items() if v[i] is not None}
                agreed = sum(w for v, w in weight.items() if v[i] == truth)
                right[i][truth] = (agreed + 4) / (sum(weight.values()) + 5)
    return chance


@dataclass
class SecretClassifier:
    """Logistic regression over the features of a candidate."""

    weights: list[float]
    intercept: float

    def accepts(self, span: Column) -> Column:
        return sum((w * f for w, f in zip(self.weights, _features(span))), F.lit(self.intercept)) > 0


def train(docs: DataFrame, text_column: str = "text") -> SecretClassifier:
    """Learn from all candidates in ``docs``; without any, the classifier accepts none.

    What reaches the driver is one row for each combination of features, 1024 at most.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    candidates = docs.select(F.explode(_matches(text, "secret")).alias("span"))
    seen = candidates.select(F.array(*_features(F.col("span"))).alias("seen")).groupBy("seen").count().collect()
    counts: dict[tuple[int | None, ...], int] = {}
    for row in seen:
        counts[_votes(row["seen"])] = counts.get(_votes(row["seen"]), 0) + row["count"]
    chance = estimate(counts)
    examples = [(Vectors.dense(row["seen"]), float(label), row["count"] * (p if label else 1 - p))
                for row in seen for p in [chance[_votes(row["seen"])]] for label in (0, 1)]
    if not examples:
        return SecretClassifier([], -1.0)
    data = docs.sparkSession.createDataFrame(examples, ["features", "label", "weight"])
    fitted = LogisticRegression(weightCol="weight", regParam=1e-3).fit(data)
    return SecretClassifier([float(w) for w in fitted.coefficients], float(fitted.intercept))


def personal_data(docs: DataFrame, classifier: SecretClassifier, text_column: str = "text", prefix: str = "") -> DataFrame:
    """``docs`` with a column of spans (start, stop, value, before) for each of KINDS.

    Places count code points, ``stop`` is exclusive.  A null text has no spans.  Secrets
    that overlap other personal data are left out.  ``prefix`` goes before the names of
    the new columns, in case ``docs`` has such names already.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    named = {kind: f"{prefix}{kind}" for kind in KINDS}
    found = docs.select("*", *(base_spans(text, kind).alias(named[kind]) for kind in BASE_KINDS),
                        F.filter(_matches(text, "secret"), classifier.accepts).alias(named["secret"]))
    others = F.concat(*(F.col(named[kind]) for kind in BASE_KINDS))
    apart = F.filter(named["secret"], lambda s: ~F.exists(
        others, lambda o: (o["start"] < s["stop"]) & (s["start"] < o["stop"])))
    return found.withColumn(named["secret"], F.when(F.size(named["secret"]) > 0, apart).otherwise(F.col(named["secret"])))


def redact(docs: DataFrame, classifier: SecretClassifier, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data in the text replaced by ``[EMAIL]``, ``[CARD]`` and so on.

    Spans that overlap are replaced together, under the name of the first.  Null texts stay
    null; other columns stay as they are.
    """
    prefix = "_" * (1 + max((len(c) for c in docs.columns), default=0))
    found = personal_data(docs, classifier, text_column, prefix)
    text = F.col(text_column)

    def tagged(kind: str) -> Column:
        return F.transform(f"{prefix}{kind}", lambda s: F.struct(
            s["start"].alias("start"), s["stop"].alias("stop"), F.lit(f"[{kind.upper()}]").alias("tag")))

    spans = F.array_sort(F.concat(*map(tagged, KINDS)))

    def add(done: Column, span: Column) -> Column:
        parts = F.concat(done["parts"], F.array(
            F.substr(text, done["place"] + 1, span["start"] - done["place"]), span["tag"]))
        return F.when(span["start"] < done["place"], F.struct(
            F.greatest(done["place"], span["stop"]).alias("place"), done["parts"].alias("parts"))).otherwise(
            F.struct(span["stop"].alias("place"), parts.alias("parts")))

    start = F.struct(F.lit(0).alias("place"), F.expr("cast(array() as array<string>)").alias("parts"))
    clean = F.aggregate(spans, start, add, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substr(text, done["place"] + 1, F.length(text))))
    touched = sum((F.size(f"{prefix}{kind}") for kind in KINDS), F.lit(0)) > 0
    return found.withColumn(text_column, F.when(touched, clean).otherwise(text)).select(*docs.columns)
