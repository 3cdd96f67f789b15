"""Centroid clustering (k-means) of integer vectors with exact arithmetic on bit planes.

Components are scaled to integers.  Bit i of all 64 components of a vector is packed into
one unsigned 64-bit number, its plane i.  The dot product of two vectors is then the sum of
2^(i+j) * popcount(plane i of one AND plane j of the other), where the highest plane, the
sign in two's complement, counts negatively.  Distances follow from dot products, so all
figures are exact, and a vector takes as many bytes as its values need.

Tasks send the componentwise sums of their clusters; only one number for each cluster and
component reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightrisk.llm.scratch import Scratch

COMPONENTS = 64
# A squared distance between vectors of this many planes still fits a signed 64-bit number.
MOST_PLANES = 28


def plane_weights(planes: int) -> np.ndarray:
    weights = np.int64(1) << np.arange(planes, dtype=np.int64)
    weights[-1] = -weights[-1]
    return weights


def pack(values: np.ndarray, planes: int) -> np.ndarray:
    """(rows, 64) integers as (rows, planes) unsigned 64-bit numbers."""
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0]


def bits(packed: np.ndarray) -> np.ndarray:
    """(rows, planes, 64) single bits of packed vectors."""
    return np.unpackbits(np.ascontiguousarray(packed, "<u8").view(np.uint8).reshape(*packed.shape, 8), axis=2, bitorder="little")


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of packed vectors ``a`` (rows, planes) with ``b``, one for all rows or one for each."""
    weights = plane_weights(a.shape[1])
    total = np.zeros(len(a), np.int64)
    for plane, weight in enumerate(weights):
        total += weight * (np.bitwise_count(a & b[..., plane, None]) @ weights)
    return total


def nearest(packed: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest centroid, squared distance) of each packed vector; ties go to the smaller number."""
    own = dot(packed, packed)
    distances = np.stack([own - 2 * dot(packed, c) + dot(c[None], c) for c in centroids], axis=1)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(found)), found]


def _rows(batch: pa.RecordBatch, planes: int) -> np.ndarray:
    joined = b"".join(batch.column(batch.schema.get_field_index("planes")).to_pylist())
    return np.frombuffer(joined, "<u8").reshape(-1, planes)


def _packed(planes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([row.tobytes() for row in pack(values, planes)], pa.binary())], ["id", "planes"])
    return run


def _sums(centroids: np.ndarray):
    """(cluster, component, total, members, inertia) of one task; totals are componentwise."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, planes = centroids.shape
        totals, members, inertia = np.zeros((k, COMPONENTS), np.int64), np.zeros(k, np.int64), np.zeros(k, np.int64)
        for batch in batches:
            packed = _rows(batch, planes)
            found, distances = nearest(packed, centroids)
            single = bits(packed)
            for cluster in np.unique(found):
                own = found == cluster
                totals[cluster] += plane_weights(planes) @ single[own].sum(axis=0, dtype=np.int64)
                members[cluster] += own.sum()
                inertia[cluster] += distances[own].sum()
        cluster, component = np.indices((k, COMPONENTS)).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column) for column in (cluster, component, totals.ravel(), members[cluster], inertia[cluster])],
            ["cluster", "component", "total", "members", "inertia"])
    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, distances = nearest(_rows(batch, centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.astype(np.int32)), pa.array(distances)],
                                             ["id", "cluster", "distance"])
    return run


def _totals(packed: DataFrame, centroids: np.ndarray) -> tuple[list[list[int]], list[int], list[int]]:
    """Exact (sums, members, inertia) of all clusters."""
    exact = lambda name: F.sum(F.col(name).cast("decimal(38,0)")).alias(name)
    rows = packed.select("planes").mapInArrow(
        _sums(centroids), "cluster long, component long, total long, members long, inertia long").groupBy(
        "cluster", "component").agg(*map(exact, ("total", "members", "inertia"))).collect()
    sums, members, inertia = [[0] * COMPONENTS for _ in centroids], [0] * len(centroids), [0] * len(centroids)
    for row in rows:
        sums[row.cluster][row.component] = int(row.total)
        members[row.cluster], inertia[row.cluster] = int(row.members), int(row.inertia)
    return sums, members, inertia


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null unless the vector has 64 finite components."""
    usable = (F.size(vector) == COMPONENTS) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid) for each vector with 64 finite components.

    Other vectors are left out.  The first centroids are the ``k`` vectors whose ids, after the
    seed, have the smallest SHA-256 digests; with fewer vectors there are fewer clusters.  Each
    round moves every centroid to the mean of its vectors, rounded down; one without vectors
    stays.  Distances are squared, and inertia is their sum over a cluster and over all.
    Repeated rows and rows without an id each count.  A vector with a scaled component of 2^27
    or more is an error, as its distances could exceed 64 bits.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "clusters")
    scaled = vectors.select(F.col(id_column).alias("id"), whole_numbers(F.col(vector_column), scale).alias("values")).where(
        "values is not null")
    low, high = scaled.agg(F.min(F.array_min("values")), F.max(F.array_max("values"))).first()
    planes = max(high or 0, -1 - (low or 0)).bit_length() + 1
    if planes > MOST_PLANES:
        raise ValueError(f"components from {low} to {high} are too large for exact distances")
    id_type = scaled.schema["id"].dataType.simpleString()
    packed = scratch.keep(scaled.mapInArrow(_packed(planes), f"id {id_type}, planes binary"), "packed")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = packed.orderBy(digest, "planes").limit(k).collect()
    centroids = np.array([np.frombuffer(row.planes, "<u8") for row in first], "<u8").reshape(-1, planes)
    if not len(centroids):
        return packed.selectExpr("id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "array(0L) centroid")
    for _ in range(rounds):
        sums, members, _ = _totals(packed, centroids)
        means = np.array([[total // n if n else 0 for total in row] for row, n in zip(sums, members)], np.int64)
        centroids = np.where(np.array(members)[:, None] > 0, pack(means, planes), centroids)
    _, _, inertia = _totals(packed, centroids)
    values = np.einsum("p,kpc->kc", plane_weights(planes), bits(centroids).astype(np.int64)).tolist()
    of_cluster = lambda figures: F.element_at(F.array(*figures), F.col("cluster") + 1)
    whole = lambda number: F.lit(number).cast("long")
    return packed.mapInArrow(_assigned(centroids), f"id {id_type}, cluster int, distance long").select(
        "id", "cluster", "distance", of_cluster(map(whole, inertia)).alias("cluster_inertia"), whole(sum(inertia)).alias("inertia"),
        of_cluster(F.array(*map(whole, row)) for row in values).alias("centroid"))
