"""Clusters vectors around centroids without measuring every vector against every centroid.

Centroids are sorted by the mean of their components.  The search for a vector starts
at its own mean and scans outward on both sides.  Two vectors of ``d`` components are
at least as far apart as ``d`` times the squared difference of their means, plus the
squared difference of their deviations.  The first part alone ends a side's scan, as it
only grows outward; both together reject a single centroid.  The distances of the few
that are left are measured in whole numbers, so the result is exact.

Every round assigns all vectors in tasks and adds up the components of each cluster
there; only these sums travel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.llm.scratch import Scratch

# Scaled components stay below this in size, so that a distance fits 64 bits.
LIMIT = 1 << 27
# Share by which rounding may lift a bound computed in floating point.
SLACK = 1e-9


class CentroidIndex:
    """Centroids in order of their component sums, which is the order of their means."""

    def __init__(self, centroids: np.ndarray) -> None:
        sums = centroids.sum(axis=1)
        self.number = np.argsort(sums, kind="stable")
        self.rows = centroids[self.number]
        self.sums = sums[self.number]
        self.spread = _spread(self.rows)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid, the smaller number on ties."""
        count, size = vectors.shape
        sums, spread = vectors.sum(axis=1), _spread(vectors)
        best = np.full(count, np.iinfo(np.int64).max)
        number = np.full(count, len(self.rows))
        above = np.searchsorted(self.sums, sums)
        scans = [(above, 1, np.arange(count)), (above - 1, -1, np.arange(count))]
        while any(len(open_) for _, _, open_ in scans):
            for side, (place, step, open_) in enumerate(scans):
                at = place[open_]
                inside = (at >= 0) & (at < len(self.rows))
                open_, at = open_[inside], at[inside]
                bound = (sums[open_] - self.sums[at]).astype(float) ** 2 / size
                reach = best[open_] * (1 + SLACK)
                near = bound <= reach
                open_, at, bound, reach = open_[near], at[near], bound[near], reach[near]
                apart = np.abs(spread[open_] - self.spread[at]) - SLACK * (spread[open_] + self.spread[at])
                possible = bound + np.maximum(apart, 0) ** 2 <= reach
                self._measure(vectors, open_[possible], at[possible], best, number)
                place[open_] += step
                scans[side] = (place, step, open_)
        return number, best

    def _measure(self, vectors, own, at, best, number) -> None:
        distance = ((vectors[own] - self.rows[at]) ** 2).sum(axis=1)
        found = self.number[at]
        better = (distance < best[own]) | ((distance == best[own]) & (found < number[own]))
        best[own[better]] = distance[better]
        number[own[better]] = found[better]


def _spread(rows: np.ndarray) -> np.ndarray:
    """Length of each row's deviation from its own mean."""
    return np.sqrt(((rows - rows.mean(axis=1, keepdims=True)) ** 2).sum(axis=1))


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``(vec_id, vector)``: the usable vectors, each component times ``scale`` and rounded down."""
    most = LIMIT // scale
    values = F.col("embedding").cast("array<double>")
    usable = (F.size(values) == size) & F.forall(values, lambda x: x.isNotNull() & (x >= -most) & (x < most))
    return vectors.where(usable).select(
        F.col("vec_id").cast("long"),
        F.transform(values, lambda x: F.floor(x * F.lit(float(scale))).cast("int")).alias("vector"),
    )


def _rows(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(-1, size)


def _moved(whole: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""
    index, (count, size) = CentroidIndex(centroids), centroids.shape

    def add_up(batches):
        sums, members = np.zeros((count, size), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            rows = _rows(batch, size)
            number, _ = index.nearest(rows)
            by_cluster = np.argsort(number, kind="stable")
            held, first = np.unique(number[by_cluster], return_index=True)
            if len(held):
                sums[held] += np.add.reduceat(rows[by_cluster], first)
            members += np.bincount(number, minlength=count)
        held = np.flatnonzero(members)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held), pa.array(members[held]), pa.array(list(sums[held]), pa.list_(pa.int64()))],
            ["cluster", "members", "sums"],
        )

    parts = whole.select("vector").mapInArrow(add_up, "cluster long, members long, sums array<long>")
    # One row for each component of each centroid, however many tasks there are.
    totals = (
        parts.select("cluster", "members", F.posexplode("sums").alias("at", "part"))
        .groupBy("cluster", "at")
        .agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("members").alias("members"))
        .collect()
    )
    moved = centroids.copy()
    for row in totals:
        moved[row.cluster, row.at] = int(row.total) // row.members
    return moved


def cluster(
    spark: SparkSession,
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    size: int = 64,
    scale: int = 256,
    seed: int = 2,
) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid)`` of every usable vector.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.  Usable is a
    vector of ``size`` components without nulls, NaN and infinities, all of them below
    ``LIMIT / scale`` in size; the others are left out.  The first centroids are the
    vectors whose ids, hashed with ``seed``, come first; fewer vectors than ``clusters`` make
    fewer centroids.  Distances are squared and in scaled units, and inertia is their sum.
    Repeated rows are vectors of their own.  A vector without an id is clustered
    but starts a centroid only if there are too few others.
    """
    whole = whole_vectors(vectors, size, scale)
    picked = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.select("vector", picked.alias("pick")).orderBy(F.asc_nulls_last("pick"), "vector")
    centroids = np.array([row.vector for row in first.limit(clusters).collect()], np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(whole, centroids)
    index = CentroidIndex(centroids) if len(centroids) else None

    def assign(batches):
        for batch in batches:
            number, distance = index.nearest(_rows(batch, size))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)],
                ["vec_id", "cluster", "distance"],
            )

    assigned = whole.mapInArrow(assign, "vec_id long, cluster int, distance long")
    assigned = Scratch(spark, "centroids").store(assigned)
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    known = [
        (number, own, sum(inertia.values()), centroids[number].tolist()) for number, own in sorted(inertia.items())
    ]
    table = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
