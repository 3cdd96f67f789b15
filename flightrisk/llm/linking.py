"""Connected components of sets that resemble each other, from groups in which such sets meet.

Groups with members in common are chained into blocks, so that no link leads out of a block.
A block that fits into a task is searched there at once, and each of its sets is sent once.
The sets of a larger block are dealt into pieces, by groups that they share, and each piece is
searched in a task.  After a few such deals most sets of a dense block are connected.  The few
that still lie apart then go to all pieces of the block, which settles it.

A block in which many sets lie apart never yields all its pairs either:

1. The members of each group are compared with one pivot only, the one that meets the most
   others.  Each comparison is exact, on the full sets.
2. Two members that both resemble the pivot are connected through it.  One that doesn't can
   only resemble another member with which it shares elements that the pivot lacks; by the
   prefix filter it is enough to look at its first (1 - threshold) * size + 1 of them in
   hash order.  These elements are the groups of the next pass.
   Two members can also share only what the pivot has.  Then it mostly contains both, and
   unless both resemble it, one is smaller than the pivot.  The other may be larger, but
   then doesn't resemble the pivot.  All members that may be concerned form one more group,
   whose pivot is its smallest member: two that share only what the smallest has both
   resemble it.  Without a member smaller than the old pivot there is no such group, so
   these pivots shrink from pass to pass and the passes end.
3. After each pass the links found so far are followed.  Links only decide components, so a
   group whose members are all connected has nothing left to tell and is dropped.  A group
   that still has members apart, and fits into a task, is searched there.

Tasks join their links by union-find; the remaining trees are merged across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightrisk.llm.scratch import Scratch
from flightrisk.llm.shingles import mix, shingle_set
from flightrisk.operators.graph import min_label_components

# What a task may hold of one group: so many sets, with so many elements altogether.
SMALL_GROUP = 1024
SMALL_TOTAL = 1 << 21
# How often the sets of a larger block are dealt into pieces.
DEALS = 3
# Entries of trees that one task joins; more are merged by joins across tasks.
MERGED_AT_ONCE = 1 << 20


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """What tells documents apart and orders them: the id, or after all ids a digest of the text if there is none."""
    missing = F.col(id_column).isNull()
    return F.struct(missing.alias("missing"), F.col(id_column).alias("id"),
                    F.when(missing, F.md5(text_column)).alias("digest"))


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def resembles(common: int, a: int, b: int, percent: int) -> bool:
    """Whether sets of ``a`` and ``b`` elements with ``common`` ones share ``percent`` per cent of their union."""
    return 100 * common >= percent * (a + b - common)


class InvertedLists:
    """For each element, the places of the sets that hold it, in ascending order."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self._ends = np.cumsum(self.sizes)
        elements = np.concatenate(sets)
        _, self._lists, self.lengths = np.unique(elements, return_inverse=True, return_counts=True)
        self._holders = np.repeat(np.arange(len(sets)), self.sizes)[np.argsort(self._lists, kind="stable")]
        self._starts = np.cumsum(self.lengths) - self.lengths

    def of(self, place: int) -> np.ndarray:
        """Numbers of the lists on which the set at ``place`` stands."""
        return self._lists[self._ends[place] - self.sizes[place]:self._ends[place]]

    def occurrences(self, lists: np.ndarray) -> np.ndarray:
        """How many of ``lists`` name each set."""
        lengths = self.lengths[lists]
        before = np.cumsum(lengths) - lengths
        entries = np.repeat(self._starts[lists] - before, lengths) + np.arange(lengths.sum())
        return np.bincount(self._holders[entries], minlength=len(self.sizes))

    def entries(self) -> np.ndarray:
        """All (list, set) pairs as ascending numbers: list * number of sets + set."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths) * len(self.sizes) + self._holders


def link_apart(parts: list[bytes], resembling: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links between sets of different parts, which then become one.

    ``resembling(query, others)`` returns those of ``others`` that resemble the query.  Sets of
    small parts are the first queries; once all sets that weren't queries are connected, no
    pair is left open.
    """
    numbers: dict[bytes, int] = {}
    part = np.array([numbers.setdefault(name, len(numbers)) for name in parts])
    waiting = np.ones(len(part), bool)
    while True:
        left = np.flatnonzero(waiting)
        sizes = np.bincount(part[left], minlength=1)
        if np.count_nonzero(sizes) < 2:
            return
        query = int(left[np.argmin(sizes[part[left]])])
        waiting[query] = False
        for other in resembling(query, np.flatnonzero(waiting & (part != part[query]))).tolist():
            if part[other] != part[query]:
                yield query, other
                part[part == part[other]] = part[query]


def _compare(percent: int):
    """Exact comparison of (pivot, member) pairs, with the groups for the next pass.

    Groups of members that the pivot mostly contains have negative keys, all others don't.
    ``smaller`` tells whether the member has fewer elements than the pivot.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, smaller, sizes, keys = [], [], [], []
            for pivot, a, b in zip(*(column(batch, c).to_pylist() for c in ("pivot", "pivot_set", "member_set"))):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                own = b[a[np.minimum(np.searchsorted(a, b), len(a) - 1)] != b]
                common = len(b) - len(own)
                linked.append(resembles(common, len(a), len(b), percent))
                prefix = own[:len(b) * (100 - percent) // 100 + 1]
                own_pivot = np.uint64(xxhash.xxh3_64_intdigest(pivot))
                found = (mix(prefix ^ own_pivot) >> np.uint64(1)).view(np.int64)
                smaller.append(len(b) < len(a))
                if (smaller[-1] or not linked[-1]) and 100 * common >= percent * len(b):
                    found = np.append(found, -1 - np.int64(own_pivot >> np.uint64(1)))
                sizes.append(len(b))
                keys.append(found)
            yield pa.RecordBatch.from_arrays(
                [column(batch, "pivot"), column(batch, "member"), pa.array(linked, pa.bool_()), pa.array(smaller, pa.bool_()),
                 pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["pivot", "member", "linked", "smaller", "size", "keys"])
    return run


def _settled(search: Callable, percent: int):
    """Apply ``search`` to the sets of each group and return the links that it finds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for group in batch.column(0):
                members = group.as_py()
                found = search([np.frombuffer(m["elements"], np.uint64) for m in members], [m["part"] for m in members], percent)
                links += [(members[i]["member"], members[j]["member"]) for i, j in found]
            yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.binary()) for k in (0, 1)],
                                             ["pivot", "member"])
    return run


def settle(groups: DataFrame, sets: DataFrame, search: Callable, percent: int) -> DataFrame:
    """(pivot, member) links within small groups (key, member, part), as ``search`` finds them.

    ``search(sets, parts, percent)`` gets sorted arrays and yields pairs of their places; it
    may leave out pairs whose members are connected already, as equal parts tell.  Each set
    goes to its group once, and groups of equal members are settled once.
    """
    distinct = (groups.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("member", "part"))).alias("members"))
                .groupBy("members").agg(F.min("key").alias("key")))
    return (distinct.select("key", F.inline("members")).join(sets, "member")
            .groupBy("key").agg(F.collect_list(F.struct("member", "part", "elements")).alias("members")).select("members")
            .mapInArrow(_settled(search, percent), "pivot binary, member binary"))


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over the links of one task: each member with the root of its tree."""
    parent: dict[bytes, bytes] = {}

    def root(x: bytes) -> bytes:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    for batch in batches:
        for a, b in zip(batch["pivot"], batch["member"]):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    yield pd.DataFrame({"member": list(parent), "part": [root(x) for x in parent]})


def components(links: list[DataFrame], scratch: Scratch, name: str) -> DataFrame:
    """(member, part) for all members of (pivot, member) links; parts are named by their smallest member.

    Each task reduces its links to trees.  Where few are left, one task joins them all.
    """
    trees = scratch.keep(reduce(DataFrame.union, links).mapInPandas(_forest, "member binary, part binary"), f"trees-{name}")
    if trees.count() > MERGED_AT_ONCE:
        found = min_label_components(trees, "member", "part").withColumnRenamed("label", "part")
    else:
        found = trees.withColumnRenamed("part", "pivot").coalesce(1).mapInPandas(_forest, "member binary, part binary")
    return scratch.keep(found, f"parts-{name}")


def connect(groups: DataFrame, sizes: DataFrame, sets: DataFrame, search: Callable, percent: int,
            scratch: Scratch) -> list[DataFrame]:
    """Tables of (pivot, member) links that connect all members as far as their sets resemble each other.

    ``groups`` holds distinct (key, member) with keys of zero or more, ``sizes`` (member, size),
    and ``sets`` (member, elements) with sorted unsigned 64-bit hashes.
    """
    tops = groups.groupBy("key").agg(F.min("member").alias("pivot"), F.count("*").alias("n"))
    chained = scratch.keep(groups.join(tops, "key"), "chained")
    blocks = components([chained.select("pivot", "member").distinct()], scratch, "blocks").withColumnRenamed("part", "block")
    weights = chained.groupBy("member").agg(F.sum("n").alias("weight"), F.array(*(
        F.min(F.xxhash64("key", F.lit(deal))) for deal in range(DEALS))).alias("homes"))
    members = scratch.keep(weights.join(sizes, "member").join(blocks, "member"), "placed")
    small = members.groupBy("block").agg(F.count("*").alias("n"), F.sum("size").alias("total")).where(
        (F.col("n") <= SMALL_GROUP) & (F.col("total") <= SMALL_TOTAL)).select("block")
    whole = members.join(small, "block", "left_semi").select(F.col("block").alias("key"), "member", F.col("member").alias("part"))
    links = [scratch.keep(settle(whole, sets, search, percent), "searched")]
    large = scratch.keep(members.join(small, "block", "left_anti").select("block", "member", "weight", "size", "homes"), "large")
    if large.isEmpty():
        return links
    dealt = scratch.keep(settle(_deal(large), sets, search, percent), "dealt")
    parts = components([dealt], scratch, "dealt")
    placed = scratch.keep(large.join(parts, "member", "left").withColumn("part", F.coalesce("part", "member")), "parted")
    few, many = _apart(placed)
    few = scratch.keep(few, "few-apart")
    links += [dealt, scratch.keep(settle(few, sets, search, percent), "finished")]
    crowded = scratch.keep(large.join(many, "block", "left_semi").select("member", "weight", "size"), "crowded")
    if crowded.isEmpty():
        return links
    return links + _by_pivots(chained, crowded, sets, search, percent, dealt, scratch)


def _pieces(members: Column, total: Column) -> Column:
    """Number of pieces into which so many sets with so many elements are dealt."""
    return F.greatest(F.ceil(members / SMALL_GROUP), F.ceil(total / SMALL_TOTAL)).cast("int")


def _deal(members: DataFrame) -> DataFrame:
    """(key, member, part): pieces of blocks that a task can search, with each set in at most one piece of each deal.

    A set goes where one of its groups goes: ``homes`` names that group for each deal.  Each deal
    ranks the groups anew, so sets with many groups in common meet often.
    """
    deals = []
    for deal in range(DEALS):
        homes = members.select("member", "size", F.col("homes")[deal].alias("home"))
        pieces = homes.groupBy("home").agg(_pieces(F.count("*"), F.sum("size")).alias("pieces"), F.count("*").alias("n")).where("n > 1")
        piece = F.pmod(F.xxhash64("member", F.lit(deal)), F.col("pieces"))
        deals.append(homes.join(pieces, "home").select(F.xxhash64("home", piece, F.lit(deal)).alias("key"), "member", F.col("member").alias("part")))
    return reduce(DataFrame.union, deals)


def _apart(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is left to search in blocks, from (block, member, size, part) of their sets.

    First (key, member, part) of blocks with few sets outside their largest part: these sets
    meet each piece of the largest part.  Then the (block) with more of them.
    """
    sizes = placed.groupBy("block", "part").agg(F.count("*").alias("n"), F.sum("size").alias("total"))
    blocks = sizes.groupBy("block").agg(
        F.max(F.struct("n", "part", "total")).alias("main"), F.sum("n").alias("n"), F.sum("total").alias("total")).select(
        "block", F.col("main.part").alias("main"), _pieces(F.col("main.n"), F.col("main.total")).alias("pieces"),
        (F.col("n") - F.col("main.n")).alias("n"), (F.col("total") - F.col("main.total")).alias("total")).where("n > 0")
    few = (F.col("n") <= SMALL_GROUP) & (F.col("total") <= SMALL_TOTAL)
    piece = F.pmod(F.xxhash64("member"), F.col("pieces")).cast("int")
    found = placed.select("block", "member", "part").join(blocks.where(few), "block")
    return (found.withColumn("piece", F.explode(F.when(F.col("part") == F.col("main"), F.array(piece))
                                                .otherwise(F.sequence(F.lit(0), F.col("pieces") - 1))))
            .select(F.struct("block", "piece").alias("key"), "member", "part"), blocks.where(~few).select("block"))


def _by_pivots(groups: DataFrame, members: DataFrame, sets: DataFrame, search: Callable, percent: int,
               known: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """More links for ``members`` that ``known`` links leave apart; ``groups`` may name others too."""
    links, step = [known], 0
    while True:
        ranked = groups.select("key", "member").join(members, "member")
        rank = F.when(F.col("key") < 0, -F.col("size")).otherwise(F.col("weight")).alias("rank")
        pivots = ranked.groupBy("key").agg(F.max(F.struct(rank, "member"))["member"].alias("pivot"))
        pairs = ranked.join(pivots, "key").where("pivot != member").select("pivot", "member").distinct()
        # the pivots' sets come last: they are sent once for each partition of their members
        compared = scratch.keep(
            pairs.join(sets.withColumnRenamed("elements", "member_set"), "member")
            .join(sets.select(F.col("member").alias("pivot"), F.col("elements").alias("pivot_set")), "pivot")
            .mapInArrow(_compare(percent),
                        "pivot binary, member binary, linked boolean, smaller boolean, size long, keys array<long>"),
            f"compared-{step}")
        links.append(scratch.keep(compared.where("linked").select("pivot", "member"), f"links-{step}"))
        parts = components(links, scratch, str(step))
        placed = compared.join(parts, "member", "left").withColumn("part", F.coalesce("part", "member"))
        apart = placed.groupBy("pivot").agg((F.min("part") != F.max("part")).alias("apart")).where("apart").select("pivot")
        # an element matters if members that lie apart have it
        keyed = placed.join(apart, "pivot", "left_semi").select(F.explode("keys").alias("key"), "member", "smaller", "size", "part")
        shared = keyed.groupBy("key").agg(
            F.count("*").alias("n"), F.sum("size").alias("total"), (F.min("part") != F.max("part")).alias("apart"),
            F.max("smaller").alias("any_smaller")).where("apart and (key >= 0 or any_smaller)").select("key", "n", "total")
        left = scratch.keep(keyed.join(shared, "key").select("key", "member", "part", "n", "total"), f"groups-{step}")
        scratch.drop(f"compared-{step}", f"trees-{step}", f"parts-{step}", f"groups-{step - 1}")
        if left.isEmpty():
            return links[1:]
        small = (F.col("n") <= SMALL_GROUP) & (F.col("total") <= SMALL_TOTAL)
        links.append(scratch.keep(settle(left.where(small), sets, search, percent), f"settled-{step}"))
        groups = left.where(~small)
        if groups.isEmpty():
            return links[1:]
        step += 1


def _set_rows(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch["text"]]
            yield pd.DataFrame({"member": [xxhash.xxh3_128_digest(s) for s in sets], "elements": [s.tobytes() for s in sets]})
    return run


def member_sets(docs: DataFrame, described: DataFrame, groups: DataFrame, words: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """(member, size) and (member, elements): the shingle sets of all classes that ``groups`` name, from one document of each."""
    firsts = described.where("class is not null").groupBy(F.col("class").alias("member")).agg(
        F.min("key").alias("key"), F.first("n_shingles").alias("size"))
    wanted = scratch.keep(firsts.join(groups.select("member").distinct(), "member", "left_semi"), "wanted")
    sets = docs.join(wanted.select("key").distinct(), "key", "left_semi").mapInPandas(
        _set_rows(words), "member binary, elements binary").dropDuplicates(["member"])
    return wanted.select("member", "size"), scratch.keep(sets, "sets")


def label_documents(described: DataFrame, links: list[DataFrame], scratch: Scratch) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) from (key, n_shingles, class) of all documents and links between classes.

    ``key`` is a ``document_key``.  Documents without a class stand alone.
    """
    classes = described.where("class is not null").groupBy("class").agg(F.min("key").alias("first"))
    joined = classes.join(components(links, scratch, "all").withColumnRenamed("member", "class"), "class")
    least = joined.groupBy("part").agg(F.min("first").alias("component"))
    merged = joined.join(least, "part").select("class", "component")
    copies = classes.join(merged, "class", "left").select("class", F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "key")
    return described.select("key", "n_shingles", "class").join(copies, "class", "left").select(
        F.col("key.id").alias("doc_id"), "n_shingles", component["id"].alias("component_id"),
        (F.col("key") == component).alias("kept"))
