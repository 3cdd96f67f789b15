"""Tries, clusters and overlap joins against brute force.  All texts and vectors are made up."""

import hashlib
import random

import numpy as np
from flightrisk.llm.clusters import cluster_vectors
from flightrisk.llm.queries import shared_beginnings
from tests.llm.test_texts import prose


def test_trie_matches_brute_force(spark):
    pick = random.Random(4)
    common = [("user", prose(i, 5)) for i in range(30)]
    talks = {}
    for conv in range(60):
        kept = pick.choice([0, 1, 3, 8, 9, 16, 17, 30])
        talks[conv] = common[:kept] + [(pick.choice(["user", None]), pick.choice(["yes", "no  no", None])) for _ in range(pick.randrange(4))]
    talks[60], talks[61] = [], talks[7]
    rows = [(conv, turn, role, text, "clash") for conv, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    rows += [(conv, None, None, None, None) for conv, turns in talks.items() if conv == 3 or not turns]
    pick.shuffle(rows)
    given = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")

    members = {}
    plain = {conv: [(role or "", text or "") for role, text in turns] for conv, turns in talks.items()}
    for conv, turns in plain.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    expected = set()
    for node, own in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = lambda top: [other for other in members if len(other) == len(top) + 1 and other[:len(top)] == top]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other)
        ends = ",".join(str(conv) for conv in sorted(own) if len(plain[conv]) == len(node))
        expected.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children(node)),
                      sum(not children(other) for other in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    found = [tuple(row) for row in shared_beginnings(given).collect()]
    assert len(found) == len(members) and set(found) == expected
    assert shared_beginnings(given.limit(0)).collect() == []


def test_clusters_match_plain_arithmetic(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(120, 64)) + draw.integers(0, 4, 120)[:, None]).astype(np.float32)
    vectors[7] = vectors[8]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [(200, None, None), (201, [1.0] * 63, None), (202, [float("nan")] * 64, None), (203, [None] * 64, None), (204, [float("inf")] * 64, None)]
    given = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster string")
    whole = np.floor(vectors.astype(float) * 1024).astype(np.int64)
    centroids = whole[sorted(range(120), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]]
    for turn in range(11):
        distances = ((whole[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest, least = distances.argmin(axis=1), distances.min(axis=1)
        if turn < 10:
            centroids = np.array([whole[nearest == c].sum(axis=0) // sum(nearest == c) if any(nearest == c) else old
                                  for c, old in enumerate(centroids)])
    found = {row.id: row for row in cluster_vectors(given).collect()}
    assert sorted(found) == list(range(120))
    for i, row in found.items():
        own = nearest == nearest[i]
        assert tuple(row)[1:] == (nearest[i], least[i], least[own].sum(), least.sum(), centroids[nearest[i]].tolist())


def test_clusters_of_few_vectors(spark):
    given = spark.createDataFrame([(1, [0.5] * 64), (1, [0.5] * 64), (None, [-2.0] * 64)], "vec_id long, embedding array<double>")
    assert sorted((row.id or 0, row.distance, row.inertia) for row in cluster_vectors(given, rounds=2).collect()) == [
        (0, 0, 0), (1, 0, 0), (1, 0, 0)]
    assert cluster_vectors(given.limit(0)).collect() == []


def linked_parts(sets, percent):
    part = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    return part


def near_copies(families: int) -> list:
    """Texts of many lengths with more and more changes, some at the very edge of the threshold."""
    texts = [None, "", " \t", "one", "ONE", "one two three", "one two three four"]
    for family in range(families):
        pick = random.Random(family)
        words = prose(family, pick.choice([12, 25, 60, 250])).split()
        for copy in range(pick.choice([2, 5, 9])):
            changed = list(words)
            for _ in range(copy * len(words) // 120 + pick.randrange(2)):
                changed[pick.choice([0, 1, -1, pick.randrange(len(words))])] = f"new{pick.random()}"
            texts.append(" ".join(changed + ["more"] * pick.randrange(2)))
    return texts
